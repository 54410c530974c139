"""From a raw loan export to the star schema: parse, filter, classify and build dimensions.

Rows are checked in this order and the first failing check names the reason a
row is dropped: a missing id, amount, term or issue date; a borrower id that is
not a whole number; an issue date that is not ``Mon-YY``. Kept rows are then
typed with strict casts, so an unparsable id, amount, term or rate stops the
job instead of silently turning into NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import (
    DEFAULT_SOURCE_STATUSES, div_round_half_up, income_band, month_index,
    parse_month_year, state_region,
)
from loanlens.functions.exact import cents
from loanlens.schemas import EXPORT_REQUIRED_COLUMNS

# A whole number in plain or exponent notation, e.g. 1077501, 1.5e6.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

REASON_MISSING_FIELD = "missing_field"
REASON_BAD_MEMBER = "bad_member"
REASON_BAD_ISSUE_DATE = "bad_issue_date"


def _member_number(text: F.Column) -> F.Column:
    """The borrower id as an exact decimal, or NULL when it is not a number."""
    return F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,10)"))


def _incomplete() -> F.Column:
    return (F.col("id").isNull() | F.col("loan_amnt").isNull() | F.col("term").isNull()
            | F.col("issue_d").isNull())


def _borrower_number() -> F.Column:
    return _member_number(F.coalesce(F.col("member_id"), F.col("id")))


def _whole(number: F.Column) -> F.Column:
    """A whole number that fits BIGINT."""
    return F.coalesce((number == F.floor(number)) & number.try_cast("bigint").isNotNull(), F.lit(False))


def classify_export_rows(export: DataFrame) -> DataFrame:
    """Add ``reason``: why a row cannot reach the star schema (NULL when it can).

    The checks are those of ``drop_incomplete``, ``resolve_borrower`` and
    ``parse_month_dates``, in that order; the first failing one names the reason.
    """
    member = _borrower_number()
    issue = parse_month_year(F.col("issue_d"))
    reason = (F.when(_incomplete(), F.lit(REASON_MISSING_FIELD))
              .when(~_whole(member), F.lit(REASON_BAD_MEMBER))
              .when(issue.isNull(), F.lit(REASON_BAD_ISSUE_DATE)))
    return export.withColumn("reason", reason)


def dropped_rows(export: DataFrame) -> DataFrame:
    """Export rows that never reach the star schema, with the first reason, text unchanged."""
    return classify_export_rows(export).where(F.col("reason").isNotNull()) \
        .select(*EXPORT_REQUIRED_COLUMNS, "reason")


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows missing the id, amount, term or issue date."""
    return raw.where(~_incomplete())


def resolve_borrower(raw: DataFrame) -> DataFrame:
    """Borrower id: member_id, else the loan id; rows whose id is not a whole number are dropped.

    Adds ``member`` (BIGINT).
    """
    member = _borrower_number()
    return raw.where(_whole(member)).withColumn("member", member.try_cast("bigint"))


def parse_month_dates(raw: DataFrame) -> DataFrame:
    """Parse ``issue_d`` and ``last_pymnt_d`` (``Mon-YY``); rows without an issue date are dropped.

    Adds ``issue_date`` and ``last_payment_date``; unparsable text becomes NULL.
    """
    return raw.withColumn("issue_date", parse_month_year(F.col("issue_d"))) \
        .where(F.col("issue_date").isNotNull()) \
        .withColumn("last_payment_date", parse_month_year(F.col("last_pymnt_d")))


def parse_terms(raw: DataFrame) -> DataFrame:
    """Term in months (first digit run of ``term``) and the rate in percent without '%' or spaces.

    Casts are strict: an unparsable term or rate stops the job. Adds
    ``term_months``, ``interest_rate`` (DOUBLE) and ``rate_text``.
    """
    rate_text = F.regexp_replace(F.col("int_rate"), r"[% ]", "")
    return raw.withColumn("term_months", F.regexp_extract(F.col("term"), r"([0-9]+)", 1).cast("int")) \
        .withColumn("rate_text", rate_text) \
        .withColumn("interest_rate", rate_text.cast("double"))


def classify_loan_status(raw: DataFrame) -> DataFrame:
    """``loan_status_clean``: DEFAULTED for exactly 'Charged Off' or 'Default', else ACTIVE (NULL too)."""
    return raw.withColumn("loan_status_clean", F.when(F.col("loan_status").isin(*DEFAULT_SOURCE_STATUSES),
                                                      "DEFAULTED").otherwise("ACTIVE"))


def effective_installment(stated: F.Column, loan_amount: F.Column, term_months: F.Column) -> F.Column:
    """Stated installment when it is a number above 0, else principal / term; half-up cents."""
    stated_num = stated.try_cast("decimal(38,10)")
    fallback = div_round_half_up(cents(loan_amount), term_months).cast("decimal(20,0)") / F.lit(100)
    return F.when(stated_num > 0, F.round(stated_num, 2)).otherwise(fallback).cast("decimal(12,2)")


def months_paid(issue: F.Column, last_payment: F.Column, term_months: F.Column) -> F.Column:
    """Calendar months from issue to last payment, plus 1, clamped to [0, term]; the term when unknown."""
    raw = month_index(last_payment) - month_index(issue) + 1
    return F.when(last_payment.isNull(), term_months) \
        .otherwise(F.least(F.greatest(raw, F.lit(0)), term_months)).cast("int")


def clean_loans(export: DataFrame) -> DataFrame:
    """Typed loans from the export rows that pass the checks; repeated rows are kept.

    The steps run in order: drop incomplete rows, resolve the borrower, parse
    dates, then (on kept rows only) parse terms and rates with strict casts and
    classify the status.
    """
    kept = parse_month_dates(resolve_borrower(drop_incomplete(export)))
    typed = classify_loan_status(parse_terms(kept))
    return typed.select(
        F.col("id").cast("bigint").alias("loan_id"),
        F.col("member").alias("member_id"),
        F.col("loan_amnt").cast("decimal(14,2)").alias("loan_amount"),
        "term_months", "interest_rate",
        effective_installment(F.col("installment"), F.col("loan_amnt").cast("decimal(14,2)"),
                              F.col("term_months")).alias("installment"),
        "issue_date", "last_payment_date",
        months_paid(F.col("issue_date"), F.col("last_payment_date"), F.col("term_months")).alias("months_paid"),
        F.col("loan_status").alias("source_status"),
        F.col("loan_status_clean").alias("loan_status"),
        "purpose", "annual_inc", "emp_length", "addr_state",
        F.col("rate_text").alias("_rate_text"),
    )


def export_clean_loans(export: DataFrame) -> DataFrame:
    return clean_loans(export).drop("_rate_text")


def first_loan_per_borrower(clean: DataFrame) -> DataFrame:
    """Each member's whole earliest-issued row, ties to the smallest loan id.

    ``min_by`` is an aggregate with a map-side partial step, so a member with a
    tenth of all loans is reduced in every partition before the shuffle.
    """
    rest = [c for c in clean.columns if c != "member_id"]
    first = clean.groupBy("member_id").agg(F.min_by(F.struct(*rest), F.struct("issue_date", "loan_id")).alias("_r"))
    return first.select("member_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def borrower_rows(first: DataFrame) -> list:
    """Dimension columns from each member's earliest row (see ``first_loan_per_borrower``)."""
    income = F.col("annual_inc").try_cast("decimal(12,2)")
    return [
        F.col("member_id").alias("customer_id"),
        F.lit(None).cast("int").alias("age"),
        income.alias("income"),
        income_band(income).alias("income_band"),
        F.coalesce(F.col("emp_length"), F.lit("Unknown")).alias("employment_type"),
        state_region(F.col("addr_state")).alias("region"),
        F.col("issue_date").alias("signup_date"),
    ]


def build_dim_customer(clean: DataFrame) -> DataFrame:
    """One borrower per member, from the member's earliest loan: income, band, tenure and region."""
    first = first_loan_per_borrower(clean.select("member_id", "loan_id", "issue_date", "annual_inc",
                                                 "emp_length", "addr_state"))
    return first.select(*borrower_rows(first))


def build_dim_loan(clean: DataFrame) -> DataFrame:
    """Every cleaned export loan renamed and typed; no deduplication."""
    return clean.select(
        "loan_id", F.col("member_id").alias("customer_id"),
        F.coalesce(F.col("purpose"), F.lit("Unknown")).alias("loan_type"),
        "loan_amount",
        F.round(F.col("_rate_text").cast("decimal(38,10)"), 2).try_cast("decimal(5,2)").alias("interest_rate"),
        "term_months", F.col("issue_date").alias("origination_date"), "loan_status",
    )


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """Daily calendar rows for a one-row frame with ``start`` and ``end`` dates, both inclusive.

    The row count is set by the span of dates, not by the data size.
    """
    days = bounds.select(F.explode(F.sequence("start", "end")).alias("date_key"))
    return days.select(
        "date_key",
        F.dayofmonth("date_key").alias("day_num"),
        F.month("date_key").alias("month_num"),
        F.date_format("date_key", "MMM").alias("month_name"),
        F.quarter("date_key").alias("quarter_num"),
        F.year("date_key").alias("year_num"),
        F.concat(F.lit("FY"), F.year("date_key").cast("string"), F.lit("-Q"),
                 F.quarter("date_key").cast("string")).alias("fiscal_period"),
    )


def build_dim_date(spark, start: dt.date, end: dt.date) -> DataFrame:
    """Daily calendar between fixed dates, both inclusive."""
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    return calendar_from_bounds(bounds)


def export_calendar(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar from the earliest issue date of the cleaned export to ``as_of``."""
    bounds = clean.agg(F.min("issue_date").alias("start")).select("start", F.lit(as_of).alias("end")) \
        .where(F.col("start").isNotNull())
    return calendar_from_bounds(bounds)
