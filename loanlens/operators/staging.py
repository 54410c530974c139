"""Staging views: the cleaned star tables every report reads.

No row is deduplicated: a repeated source row stays repeated, so reports count
it each time, as the views they reproduce do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import dpd_bucket, trim_upper


def stg_customer(dim_customer: DataFrame) -> DataFrame:
    """Borrowers with an id; missing age and income become 0, missing labels 'Unknown'.

    Labels are not trimmed or re-cased, and the band is not recomputed.
    """
    return dim_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.coalesce("age", F.lit(0)).cast("int").alias("age"),
        F.coalesce("income", F.lit(0)).cast("decimal(12,2)").alias("income"),
        F.coalesce("income_band", F.lit("Unknown")).alias("income_band"),
        F.coalesce("employment_type", F.lit("Unknown")).alias("employment_type"),
        F.coalesce("region", F.lit("Unknown")).alias("region"),
        "signup_date",
    )


def stg_loan(dim_loan: DataFrame) -> DataFrame:
    """Loans with an id and a positive amount; type defaults to 'Unknown'; status trimmed, upper-cased."""
    return dim_loan.where(F.col("loan_id").isNotNull() & (F.col("loan_amount") > 0)).select(
        "loan_id", "customer_id",
        F.coalesce("loan_type", F.lit("Unknown")).alias("loan_type"),
        "loan_amount", "interest_rate", "term_months", "origination_date",
        trim_upper(F.col("loan_status")).alias("loan_status"),
    )


def stg_payments(fact_payments: DataFrame, require_payment_id: bool = True) -> DataFrame:
    """Installments with an id; amounts and lateness zero-filled; status normalised; DPD bucket added.

    ``require_payment_id=False`` is for ledgers built in this library whose rows
    all receive ids, so reports over them need not number the rows first.
    """
    days_late = F.coalesce("days_late", F.lit(0)).cast("int")
    kept = fact_payments.where(F.col("payment_id").isNotNull()) if require_payment_id else fact_payments
    return kept.select(
        "payment_id", "loan_id", "due_date", "paid_date",
        F.coalesce("amount_due", F.lit(0)).cast("decimal(12,2)").alias("amount_due"),
        F.coalesce("amount_paid", F.lit(0)).cast("decimal(12,2)").alias("amount_paid"),
        days_late.alias("days_late"),
        trim_upper(F.col("status")).alias("status"),
        dpd_bucket(days_late).alias("dpd_bucket"),
    )
