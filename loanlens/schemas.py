"""Typed schemas of the star tables and the declared string lengths.

Keys are BIGINT (a large ledger overflows 32 bits), money is exact DECIMAL with
two places, dates are DATE. The first column of each table is its primary key.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DecimalType(12, 2)),
    T.StructField("income_band", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.DateType()),
    T.StructField("day_num", T.IntegerType()),
    T.StructField("month_num", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter_num", T.IntegerType()),
    T.StructField("year_num", T.IntegerType()),
    T.StructField("fiscal_period", T.StringType()),
])

DIM_LOAN = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("loan_type", T.StringType()),
    T.StructField("loan_amount", T.DecimalType(14, 2)),
    T.StructField("interest_rate", T.DecimalType(5, 2)),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("origination_date", T.DateType()),
    T.StructField("loan_status", T.StringType()),
])

FACT_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("paid_date", T.DateType()),
    T.StructField("amount_due", T.DecimalType(12, 2)),
    T.StructField("amount_paid", T.DecimalType(12, 2)),
    T.StructField("days_late", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

DIM_RISK_SCORE = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("default_probability", T.DoubleType()),
])

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_loan": DIM_LOAN,
    "dim_date": DIM_DATE,
    "fact_payments": FACT_PAYMENTS,
}

# Load order: parents before children.
STAR_TABLES = ("dim_customer", "dim_loan", "dim_date", "fact_payments")

PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_loan": "loan_id",
    "dim_date": "date_key",
    "fact_payments": "payment_id",
}

# Child table, child column, parent table, parent key.
FOREIGN_KEYS = (
    ("dim_loan", "customer_id", "dim_customer", "customer_id"),
    ("fact_payments", "loan_id", "dim_loan", "loan_id"),
    ("fact_payments", "due_date", "dim_date", "date_key"),
)

# Declared maximum string lengths, in characters, per table and column.
DECLARED_LENGTHS = {
    "dim_customer": {"income_band": 20, "employment_type": 30, "region": 30},
    "dim_loan": {"loan_type": 30, "loan_status": 20},
    "dim_date": {"month_name": 10, "fiscal_period": 10},
    "fact_payments": {"status": 20},
}

# The thirteen columns the loan export must carry.
EXPORT_REQUIRED_COLUMNS = (
    "id", "member_id", "loan_amnt", "term", "int_rate", "installment", "issue_d",
    "loan_status", "purpose", "annual_inc", "emp_length", "addr_state", "last_pymnt_d",
)

# Texts that a CSV reader takes as a missing value when they are the whole field.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
