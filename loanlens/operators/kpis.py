"""Portfolio KPIs over the staged tables.

Each function takes staged frames (see ``staging``) and returns the report's
columns in order. Joins of installments to loans aggregate installments per
loan first: an installment table is orders of magnitude larger than the loan
table, and a hot loan (a suspense account that posts a tenth of all rows)
collapses to a few rows in the map-side partial aggregate instead of landing
in one join task. Loans are likewise summed per borrower before borrowers are
joined, so a partner account owning a tenth of all loans is one row per
partition by the time it reaches the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import cents, div_round_half_up, month_index, month_start, ratio4, ratio4_from_rates
from loanlens.functions.exact import to_ten_thousandths
from loanlens.operators.ordering import rank_desc

DEFAULTED = "DEFAULTED"


def _is_default(col: str) -> F.Column:
    return F.when(F.col(col) == DEFAULTED, 1).otherwise(0)


def _money(col: F.Column) -> F.Column:
    return col.cast("decimal(38,2)")


def kpi_default_rate_overall(loan: DataFrame) -> DataFrame:
    """Share of staged loans whose status is exactly DEFAULTED (NULL counts in the total)."""
    agg = loan.agg(F.count(F.lit(1)).alias("total_loans"),
                   F.sum(_is_default("loan_status")).alias("defaulted_loans"))
    return agg.select(ratio4(F.col("defaulted_loans"), F.col("total_loans")).alias("default_rate"),
                      F.col("total_loans").cast("long"), F.col("defaulted_loans").cast("long"))


def monthly_counts(loan: DataFrame) -> DataFrame:
    """Loans and defaults per origination month."""
    return loan.groupBy(month_start(F.col("origination_date")).alias("origination_month")).agg(
        F.count(F.lit(1)).alias("loans_originated"),
        F.sum(_is_default("loan_status")).alias("defaults"))


def monthly_default_rate(counts: DataFrame) -> DataFrame:
    return counts.select("origination_month", F.col("loans_originated").cast("long"),
                         F.col("defaults").cast("long"),
                         ratio4(F.col("defaults"), F.col("loans_originated")).alias("default_rate"))


def kpi_default_rate_by_month(loan: DataFrame) -> DataFrame:
    """Loans, defaults and default rate per origination month, ascending; empty months absent."""
    return monthly_default_rate(monthly_counts(loan)).orderBy(F.col("origination_month").asc_nulls_first())


def _segment_counts(loan: DataFrame, customer: DataFrame) -> DataFrame:
    per_customer = loan.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "loan_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_is_default("loan_status")).alias("_d"))
    joined = per_customer.join(customer.select("customer_id", "region", "income_band"),
                               on="customer_id", how="inner")
    return joined.groupBy("region", "income_band", "loan_type").agg(
        F.sum("_n").alias("total_loans"), F.sum("_d").alias("defaults"))


def kpi_default_rate_by_segment(loan: DataFrame, customer: DataFrame) -> DataFrame:
    """Default rate per (region, income band, loan type); every matching loan-borrower pair counts."""
    seg = _segment_counts(loan, customer)
    return seg.select("region", "income_band", "loan_type", F.col("total_loans").cast("long"),
                      F.col("defaults").cast("long"),
                      ratio4(F.col("defaults"), F.col("total_loans")).alias("default_rate"))


def kpi_funnel(loan: DataFrame, customer: DataFrame) -> DataFrame:
    """The segment report as an approval-to-default funnel, worst default rate first."""
    seg = kpi_default_rate_by_segment(loan, customer)
    return seg.select("region", "income_band", "loan_type",
                      F.col("total_loans").alias("loans_approved"),
                      F.col("defaults").alias("loans_defaulted"), "default_rate") \
        .orderBy(F.col("default_rate").desc_nulls_last())


def bucket_counts(pay: DataFrame) -> DataFrame:
    """Installments and amount due per DPD bucket."""
    return pay.groupBy("dpd_bucket").agg(F.count(F.lit(1)).alias("installment_count"),
                                         F.sum("amount_due").alias("total_amount_due"))


def delinquency_report(counts: DataFrame) -> DataFrame:
    """Bucket counts with each bucket's share of all installments (over at most five rows)."""
    everything = Window.partitionBy()
    return counts.select("dpd_bucket", F.col("installment_count").cast("long"),
                         _money(F.col("total_amount_due")).alias("total_amount_due"),
                         ratio4(F.col("installment_count"),
                                F.sum("installment_count").over(everything)).alias("pct_of_installments"))


def kpi_delinquency_buckets(pay: DataFrame) -> DataFrame:
    """Installments and amount due per DPD bucket with each bucket's share of installments."""
    return delinquency_report(bucket_counts(pay))


def loan_balances(pay: DataFrame) -> DataFrame:
    """Per loan_id (NULL ids form one group): arrears and whether any installment was past due."""
    return pay.groupBy("loan_id").agg(
        F.sum(F.col("amount_due") - F.col("amount_paid")).alias("outstanding_balance"),
        F.max(F.when(F.col("dpd_bucket") != "Current", 1).otherwise(0)).alias("is_delinquent"))


def portfolio_at_risk_from_balances(balances: DataFrame) -> DataFrame:
    """Portfolio at risk from per-loan balances and delinquency flags."""
    agg = balances.agg(
        F.sum(F.when(F.col("is_delinquent") == 1, F.col("outstanding_balance"))
              .otherwise(F.lit(0))).alias("bar"),
        F.sum("outstanding_balance").alias("tot"))
    return agg.select(
        ratio4(cents(F.col("bar")), cents(F.col("tot"))).alias("portfolio_at_risk_ratio"),
        _money(F.col("bar")).alias("balance_at_risk"),
        _money(F.col("tot")).alias("total_outstanding"))


def kpi_portfolio_at_risk(pay: DataFrame) -> DataFrame:
    """Arrears of loans ever delinquent over all arrears; NULL ratio when all arrears are 0."""
    return portfolio_at_risk_from_balances(loan_balances(pay))


def kpi_ead_lgd(loan: DataFrame, pay: DataFrame) -> DataFrame:
    """Exposure at default and loss given default per defaulted loan with installments.

    Every loan-installment pair counts, so a loan row repeated k times counts its
    installments k times; installments are summed per loan before the join.
    """
    per_loan = pay.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.sum(F.col("amount_due") - F.col("amount_paid")).alias("_exposure"))
    defaulted = loan.where(F.col("loan_status") == DEFAULTED).select("loan_id", "loan_amount", "loan_status")
    grouped = defaulted.join(per_loan, on="loan_id", how="inner") \
        .groupBy("loan_id", "loan_amount", "loan_status").agg(F.sum("_exposure").alias("ead"))
    return grouped.select("loan_id", "loan_amount", _money(F.col("ead")).alias("ead"),
                          ratio4(cents(F.col("ead")), cents(F.col("loan_amount"))).alias("lgd_ratio"))


def kpi_recovery_rate(ead_lgd: DataFrame) -> DataFrame:
    """1 - round(sum(ead) / sum(principal), 4): principal-weighted, rounded before subtracting."""
    agg = ead_lgd.agg(F.sum("ead").alias("e"), F.sum("loan_amount").alias("p"))
    # r in whole ten-thousandths, so that 1 - r stays exact.
    r = div_round_half_up(cents(F.col("e")) * F.lit(10000), cents(F.col("p")))
    return agg.select(((F.lit(10000) - r) / F.lit(10000.0)).alias("recovery_rate"))


def installment_months(pay: DataFrame, *more: Column) -> DataFrame:
    """What the vintage report needs of an installment: its loan, month and whether it defaulted, and ``more``."""
    return pay.where(F.col("loan_id").isNotNull()).select(
        "loan_id", month_index(F.col("due_date")).alias("_due_m"), _is_default("status").alias("_d"), *more)


def loan_months(loan: DataFrame) -> DataFrame:
    """What the vintage report needs of a loan: its origination month, as a date and as a number."""
    return loan.select("loan_id", month_start(F.col("origination_date")).alias("vintage_month"),
                       month_index(F.col("origination_date")).alias("_orig_m"))


def vintage_matches(installments: DataFrame, loans: DataFrame, *parts: str) -> DataFrame:
    """Every pair of a loan (``loan_months``) and one of its installments (``installment_months``).

    A task holds its loans and lets the installments pass by: sorting them would take
    memory for all postings of an account that has very many. ``parts`` names columns on
    which both must agree too.
    """
    return installments.join(loans.hint("shuffle_hash"), on=["loan_id", *parts], how="inner")


def vintage_counts(matched: DataFrame) -> DataFrame:
    """Installments and defaulted ones per cell of the vintage report, from installments joined to their loans."""
    return matched.groupBy("vintage_month", (F.col("_due_m") - F.col("_orig_m")).cast("int").alias("months_on_book")) \
        .agg(F.count(F.lit(1)).alias("loans_in_cohort"), F.sum("_d").cast("long").alias("cumulative_defaults"))


def vintage_report(counts: DataFrame) -> DataFrame:
    """The vintage report's columns from its counts."""
    return counts.select("vintage_month", "months_on_book", "loans_in_cohort", "cumulative_defaults",
                         ratio4(F.col("cumulative_defaults"), F.col("loans_in_cohort")).alias("cohort_default_rate"))


def kpi_vintage_analysis(loan: DataFrame, pay: DataFrame, ordered: bool = True) -> DataFrame:
    """Installments and defaulted installments per origination month and months on book.

    Months on book count calendar months and ignore the day. Matches are counted before
    the second, small shuffle.
    """
    out = vintage_report(vintage_counts(vintage_matches(installment_months(pay), loan_months(loan))))
    if ordered:
        out = out.orderBy(F.col("vintage_month").asc_nulls_first(), F.col("months_on_book").asc_nulls_first())
    return out


def _customer_exposure(ead_lgd: DataFrame, loan: DataFrame, customer: DataFrame) -> DataFrame:
    per_loan = ead_lgd.groupBy("loan_id").agg(F.sum("ead").alias("_ead"))
    per_customer = per_loan.join(loan.select("loan_id", "customer_id"), on="loan_id", how="inner") \
        .where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.sum("_ead").alias("_ead"))
    joined = per_customer.join(customer.select("customer_id", "region", "income_band"),
                               on="customer_id", how="inner")
    return joined.groupBy("customer_id", "region", "income_band") \
        .agg(_money(F.sum("_ead")).alias("total_ead"))


def kpi_top_risky_customers(ead_lgd: DataFrame, loan: DataFrame, customer: DataFrame) -> DataFrame:
    """Borrowers by total exposure at default with RANK() (ties share, next rank skips); no order.

    The rank is computed by ranges of the exposure, not in one task.
    """
    groups = _customer_exposure(ead_lgd, loan, customer)
    ranked = rank_desc(groups, "total_ead", out="risk_rank")
    return ranked.select("customer_id", "region", "income_band", "total_ead",
                         F.col("risk_rank").cast("long"))


def top_risky_customers(ead_lgd: DataFrame, loan: DataFrame, customer: DataFrame, n: int = 10) -> DataFrame:
    """The borrowers ranked n or better, keeping everyone tied at the cut, by rank.

    The n-th largest exposure t comes from a distributed top-n. Rows at or above
    t hold at most n distinct exposures (every larger value is among the top n
    rows), so their ranks are computed on that table of at most n rows and
    broadcast back: a bound that holds however many borrowers tie at the cut.
    """
    groups = _customer_exposure(ead_lgd, loan, customer)
    cut = groups.select("total_ead").orderBy(F.col("total_ead").desc_nulls_last()).limit(n) \
        .agg(F.min("total_ead").alias("_cut"))
    head = groups.where(F.col("total_ead") >= cut.scalar())
    values = head.groupBy("total_ead").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col("total_ead").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select("total_ead", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("risk_rank"))
    ranked = head.join(F.broadcast(ranks), on="total_ead", how="inner")
    return ranked.select("customer_id", "region", "income_band", "total_ead",
                         F.col("risk_rank").cast("long")).orderBy("risk_rank")


def _monthly_window():
    # Month rows: one per calendar month with loans, a small bounded frame.
    return Window.orderBy(F.col("origination_month").asc_nulls_first())


def kpi_default_rate_mom_change(by_month: DataFrame) -> DataFrame:
    """Previous and next month's rate and the change from the previous; adjacent rows, no gap filling."""
    w = _monthly_window()
    q = to_ten_thousandths(F.col("default_rate"))
    prev_q = F.lag(q).over(w)
    return by_month.select(
        "origination_month", "default_rate",
        F.lag("default_rate").over(w).alias("prev_month_default_rate"),
        ((q - prev_q) / F.lit(10000.0)).alias("mom_change"),
        F.lead("default_rate").over(w).alias("next_month_default_rate"))


def kpi_default_rate_rolling_avg(by_month: DataFrame) -> DataFrame:
    """Mean of this and up to two previous monthly rates, rounded half away from zero to 4 places."""
    w = _monthly_window().rowsBetween(-2, 0)
    q = to_ten_thousandths(F.col("default_rate"))
    return by_month.select(
        "origination_month", "default_rate",
        ratio4_from_rates(F.sum(q).over(w), F.count(q).over(w)).alias("rolling_3mo_avg_default_rate"))


def kpi_cohort_6mo_snapshot(vintage: DataFrame, months_on_book: int = 6) -> DataFrame:
    """Vintages at the given months on book, ranked worst default rate first.

    One row per vintage month: a small, bounded frame.
    """
    cohort = vintage.where(F.col("months_on_book") == months_on_book)
    w = Window.orderBy(F.col("cohort_default_rate").desc_nulls_last())
    return cohort.select("vintage_month", "loans_in_cohort", "cumulative_defaults", "cohort_default_rate",
                         F.rank().over(w).cast("long").alias("worst_cohort_rank"))


def vintage_preview(vintage: DataFrame, n: int = 20) -> DataFrame:
    """The first n vintage rows by vintage month, then months on book (a top-n, not a full sort)."""
    return vintage.orderBy(F.col("vintage_month").asc_nulls_first(),
                           F.col("months_on_book").asc_nulls_first()).limit(n)


def collections_by_fiscal_period(pay: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Installments due, amounts due and paid, collection rate and defaults per fiscal period.

    Installments are first summed per due date (a few thousand rows however
    large the ledger), then joined to the calendar. Due dates missing from the
    calendar form the NULL period. Ordered by period.
    """
    per_day = pay.groupBy("due_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount_due").alias("_due"), F.sum("amount_paid").alias("_paid"),
        F.sum(_is_default("status")).alias("_def"))
    days = dim_date.select(F.col("date_key").alias("due_date"), "fiscal_period")
    joined = per_day.join(days, on="due_date", how="left")
    agg = joined.groupBy("fiscal_period").agg(
        F.sum("_n").alias("installments"), F.sum("_due").alias("amount_due"), F.sum("_paid").alias("amount_paid"),
        F.sum("_def").alias("defaulted_installments"))
    return agg.select(
        "fiscal_period", F.col("installments").cast("long"), _money(F.col("amount_due")).alias("amount_due"),
        _money(F.col("amount_paid")).alias("amount_paid"),
        ratio4(cents(F.col("amount_paid")), cents(F.col("amount_due"))).alias("collection_rate"),
        F.col("defaulted_installments").cast("long")).orderBy(F.col("fiscal_period").asc_nulls_first())


def expected_loss_by_segment(loan: DataFrame, customer: DataFrame, scores: DataFrame, recovery_rate: DataFrame) -> DataFrame:
    """Expected credit loss of active, scored loans per region, income band and loan type.

    A loan's expected loss is its default probability times its amount times the
    portfolio's loss rate, one minus the recovery rate. Equal loan, borrower and score
    rows count once. Loans are summed up per borrower before they meet the borrowers, so
    one that owns many loans is a few rows by then.
    """
    active = loan.where(F.col("loan_status") == "ACTIVE").distinct()
    chance = scores.groupBy("loan_id").agg(F.max("default_probability").alias("p"))
    owned = active.join(chance, "loan_id").groupBy("customer_id", "loan_type").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").alias("principal"),
        F.sum(F.col("p") * F.col("loan_amount").cast("double")).alias("at_risk"))
    borrowers = customer.select("customer_id", "region", "income_band").distinct()
    loss_rate = F.lit(1.0) - recovery_rate.select("recovery_rate").scalar()
    return owned.join(borrowers, "customer_id").groupBy("region", "income_band", "loan_type").agg(
        F.sum("loans").alias("loans"), F.sum("principal").cast("decimal(38,2)").alias("principal"),
        F.sum("at_risk").alias("at_risk")).select(
        "region", "income_band", "loan_type", "loans", "principal", (F.col("at_risk") * loss_rate).alias("expected_loss"))
