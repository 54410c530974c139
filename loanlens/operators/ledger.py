"""Installment schedules and payment ledgers.

Two ledgers are built here: one reconstructed from loan-level summaries of an
export (status, term, installment, last payment), and one simulated from each
loan's terms and per-installment behaviour draws. Schedules are generated with
``explode(sequence(...))`` bounded by the snapshot date, so a loan expands only
into the installments already due; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import DEFAULT_SOURCE_STATUSES, LATE_SOURCE_STATUS_DAYS, month_index
from loanlens.functions.exact import cents, div_round_half_up
from loanlens.operators.joins import skew_safe_join
from loanlens.operators.ordering import expand_copies, number_rows, prefix_before
from loanlens.schemas import FACT_PAYMENTS

LEDGER_COLUMNS = [f.name for f in FACT_PAYMENTS.fields]


def monthly_schedule(loans: DataFrame, as_of: dt.date, start: str = "issue_date",
                     term: str = "term_months") -> DataFrame:
    """Add ``m`` and ``due_date``: one row per installment m in 1..term due by ``as_of``.

    ``due_date`` is the start date plus m calendar months (clipped to the month's
    end). Loans with a term below 1 give no rows.
    """
    as_of_col = F.lit(as_of)
    months_left = month_index(as_of_col) - month_index(F.col(start))
    last = F.least(F.col(term), months_left)
    with_m = loans.where((F.col(term) >= 1) & (last >= 1)).withColumn(
        "m", F.explode(F.sequence(F.lit(1), last)))
    return with_m.withColumn("due_date", F.add_months(F.col(start), F.col("m"))) \
        .where(F.col("due_date") <= as_of_col)


def export_monthly_schedule(clean: DataFrame, as_of: dt.date) -> DataFrame:
    return monthly_schedule(clean, as_of).select("loan_id", "m", "due_date")


def _months_due(as_of: dt.date, start: str, term: str) -> F.Column:
    """How many of m = 1..term have start + m calendar months on or before ``as_of``."""
    as_of_col = F.lit(as_of)
    months = month_index(as_of_col) - month_index(F.col(start))
    # In the snapshot's month the due day is clipped to that month's end.
    lands_after = F.least(F.dayofmonth(F.col(start)), F.dayofmonth(F.last_day(as_of_col))) > F.dayofmonth(as_of_col)
    n = months - F.when(lands_after, 1).otherwise(0)
    return F.when(F.col(term) >= 1, F.greatest(F.least(n, F.col(term)), F.lit(0))).otherwise(F.lit(0))


def _ledger_rows(sched: DataFrame, as_of: dt.date) -> DataFrame:
    late_days = F.create_map(*[x for k, v in LATE_SOURCE_STATUS_DAYS.items() for x in (F.lit(k), F.lit(v))])
    src = F.col("source_status")
    is_late_month = (F.col("m") == F.col("months_paid")) & src.isin(*LATE_SOURCE_STATUS_DAYS)
    paid = F.col("m") <= F.col("months_paid")
    defaulted = src.isin(*DEFAULT_SOURCE_STATUSES)
    status = F.when(is_late_month, "LATE").when(paid, "PAID").when(defaulted, "DEFAULTED")
    rows = sched.withColumn("status", status).where(F.col("status").isNotNull())
    is_def = F.col("status") == "DEFAULTED"
    carried = [c for c in ("_first", "_k", "_copy", "_simple") if c in sched.columns]
    return rows.select(
        *carried, "loan_id", "m", "due_date",
        F.when(~is_def, F.col("due_date")).alias("paid_date"),
        F.col("installment").alias("amount_due"),
        F.when(is_def, F.lit(0).cast("decimal(12,2)")).otherwise(F.col("installment")).alias("amount_paid"),
        F.when(is_def, F.datediff(F.lit(as_of), F.col("due_date")))
        .when(F.col("status") == "LATE", F.try_element_at(late_days, src))
        .otherwise(F.lit(0)).cast("int").alias("days_late"),
        "status",
    )


def reconstruct_ledger(clean: DataFrame, as_of: dt.date, with_ids: bool = True) -> DataFrame:
    """Installment ledger of export loans, rebuilt from status, term, installment and last payment.

    First matching rule per installment m: the last paid month of a late loan is
    LATE; months up to ``months_paid`` are PAID; later months of a charged-off or
    defaulted loan are DEFAULTED; anything else is not yet a ledger row.

    Payment ids number the rows 1..n by loan_id, then m; copies of a loan row
    take consecutive ids. The row count of each loan row follows from its
    terms, so ids come from a prefix sum over loans and a closed form inside a
    loan; only loans carried by export rows that differ need numbering by a
    window over their (few) rows.
    """
    if not with_ids:
        return _ledger_rows(monthly_schedule(clean, as_of), as_of) \
            .withColumn("payment_id", F.lit(None).cast("bigint")).select(*LEDGER_COLUMNS)
    cols = ["loan_id", "term_months", "installment", "issue_date", "months_paid", "source_status"]
    variants = clean.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    n_due = _months_due(as_of, "issue_date", "term_months")
    rows_each = F.when(F.col("source_status").isin(*DEFAULT_SOURCE_STATUSES), n_due) \
        .otherwise(F.least(F.greatest(F.col("months_paid"), F.lit(0)), n_due))
    variants = variants.withColumn("_rows", rows_each)
    per_loan = variants.groupBy("loan_id").agg(F.sum(F.col("_rows") * F.col("_k")).alias("_n"),
                                               F.count(F.lit(1)).alias("_variants"))
    offsets = prefix_before(per_loan, ["loan_id"], "_n", out="_first") \
        .select("loan_id", "_first", (F.col("_variants") == 1).alias("_simple"))
    # Loan-sized frame read by both paths below; the ledger itself is never cached.
    loans = variants.join(offsets, on="loan_id", how="inner").persist(StorageLevel.MEMORY_AND_DISK)

    # One distinct row per loan: copy c of installment m takes id _first + (m-1)*k + c + 1.
    # Copies are expanded on the loan table (in chunks for huge counts) before the schedule.
    copies = expand_copies(loans.where(F.col("_simple")), "_k", "_copy")
    simple = _ledger_rows(monthly_schedule(copies, as_of), as_of).withColumn(
        "payment_id", F.col("_first") + (F.col("m") - 1) * F.col("_k") + F.col("_copy") + 1)

    # Differing rows share the loan: order its rows by m and values, copies adjacent.
    order = [F.col(c).asc_nulls_first() for c in ["m"] + LEDGER_COLUMNS[2:]]
    w = Window.partitionBy("loan_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    mixed = _ledger_rows(monthly_schedule(loans.where(~F.col("_simple")), as_of), as_of)
    mixed = mixed.groupBy("_first", "loan_id", "m", *LEDGER_COLUMNS[2:]).agg(F.sum("_k").alias("_k"))
    mixed = mixed.withColumn("_before", F.coalesce(F.sum("_k").over(w), F.lit(0)))
    mixed = expand_copies(mixed, "_k", "_copy").withColumn(
        "payment_id", F.col("_first") + F.col("_before") + F.col("_copy") + 1)
    return simple.select(*LEDGER_COLUMNS).unionByName(mixed.select(*LEDGER_COLUMNS))


def assign_payment_ids(ledger: DataFrame) -> DataFrame:
    """Number ledger rows 1..n densely by loan_id, then installment m; repeats take consecutive ids."""
    cols = ["loan_id", "m"] + [c for c in LEDGER_COLUMNS if c not in ("payment_id", "loan_id")]
    numbered = number_rows(ledger.select(*cols), "loan_id", ["m"], out="payment_id")
    return numbered.select(*LEDGER_COLUMNS)


def _installments_due(as_of: dt.date, interval_days: int) -> F.Column:
    """Number of fixed-interval installments of a loan due by ``as_of`` (0 when the term is below 1)."""
    span = F.datediff(F.lit(as_of), F.col("origination_date"))
    last = F.least(F.col("term_months"), F.floor(span / interval_days).cast("int"))
    return F.when((F.col("term_months") >= 1) & (last >= 1), last).otherwise(F.lit(0))


def _fixed_interval_rows(loans: DataFrame, as_of: dt.date, interval_days: int) -> DataFrame:
    due = _installments_due(as_of, interval_days)
    rows = loans.where(due >= 1).withColumn("m", F.explode(F.sequence(F.lit(1), due)))
    amount = (div_round_half_up(cents(F.col("loan_amount")), F.col("term_months")).cast("decimal(20,0)")
              / F.lit(100)).cast("decimal(12,2)")
    return rows.withColumn("due_date", F.date_add(F.col("origination_date"), F.col("m") * interval_days)) \
        .withColumn("amount_due", amount)


def _distinct_loans(loans: DataFrame) -> DataFrame:
    # Rows that share a loan_id are copies; one per loan, partitioned by loan_id.
    return loans.select("loan_id", "loan_amount", "term_months", "origination_date") \
        .dropDuplicates(["loan_id"])


def fixed_interval_schedule(loans: DataFrame, as_of: dt.date, interval_days: int = 30) -> DataFrame:
    """Equal installments every ``interval_days`` days up to ``as_of``, once per loan.

    amount_due = principal / term, rounded half up to cents, with no interest
    and no final true-up. Loans with a NULL or non-positive term give no rows.
    """
    return _fixed_interval_rows(_distinct_loans(loans), as_of, interval_days) \
        .select("loan_id", "m", "due_date", "amount_due")


def apply_payment_outcomes(schedule: DataFrame, as_of: dt.date) -> DataFrame:
    """Classify scheduled installments that carry their loan's behaviour draws.

    Draws: ``default_month`` (installment at which the loan defaults, NULL for
    never), and per installment ``late_days`` (NULL: on time) and
    ``paid_offsets`` (days the payment lands after the due date). First match:
    at or after the default month DEFAULTED; with late days LATE; otherwise
    PAID, landing ``offset`` days after the due date.
    """
    late = F.try_element_at(F.col("late_days"), F.col("m"))
    offset = F.coalesce(F.try_element_at(F.col("paid_offsets"), F.col("m")), F.lit(0))
    defaulted = F.col("default_month").isNotNull() & (F.col("m") >= F.col("default_month"))
    status = F.when(defaulted, "DEFAULTED").when(late.isNotNull(), "LATE").otherwise("PAID")
    carried = [c for c in ("_first",) if c in schedule.columns]
    return schedule.select(
        *carried, "loan_id", "m", "due_date",
        F.when(defaulted, F.lit(None).cast("date"))
        .when(late.isNotNull(), F.date_add("due_date", late))
        .otherwise(F.date_add("due_date", offset)).alias("paid_date"),
        "amount_due",
        F.when(defaulted, F.lit(0).cast("decimal(12,2)")).otherwise(F.col("amount_due")).alias("amount_paid"),
        F.when(defaulted, F.datediff(F.lit(as_of), F.col("due_date")))
        .when(late.isNotNull(), late).otherwise(F.lit(0)).cast("int").alias("days_late"),
        status.alias("status"),
    )


def simulate_ledger(loans: DataFrame, behaviour: DataFrame, as_of: dt.date, with_ids: bool = True,
                    interval_days: int = 30) -> DataFrame:
    """Ledger of every loan's fixed-interval installments classified by its behaviour draws.

    Draws are joined per loan (both sides one row per loan_id and partitioned by
    it) before the schedule is expanded, so the join moves loans, not installments.
    A loan without draws never defaults, is never late and pays on the due date.
    Each loan appears once, so payment ids need no ledger-sized numbering: a
    loan's first id follows from the installment counts of the loans before it
    (a prefix sum over the loan table), and installment m takes that id + m - 1.
    """
    draws = behaviour.select("loan_id", "default_month", "late_days", "paid_offsets") \
        .dropDuplicates(["loan_id"])
    with_draws = _distinct_loans(loans).join(draws, on="loan_id", how="left")
    if with_ids:
        # Loan-sized frame read by the counts and by the expansion.
        with_draws = with_draws.persist(StorageLevel.MEMORY_AND_DISK)
        counts = with_draws.select("loan_id", _installments_due(as_of, interval_days).alias("_n"))
        offsets = prefix_before(counts, ["loan_id"], "_n", out="_first").select("loan_id", "_first")
        with_draws = with_draws.join(offsets, on="loan_id", how="inner")
    else:
        with_draws = with_draws.withColumn("_first", F.lit(None).cast("long"))
    rows = _fixed_interval_rows(with_draws, as_of, interval_days)
    ledger = apply_payment_outcomes(rows, as_of)
    return ledger.select((F.col("_first") + F.col("m")).cast("long").alias("payment_id"),
                         *[c for c in LEDGER_COLUMNS if c != "payment_id"])


def derive_loan_status(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Loan status from installments: DEFAULTED if any installment defaulted, else ACTIVE.

    Defaulted loan ids are reduced to a distinct set (partially aggregated per
    partition) before a left join back to every loan row.
    """
    defaulted_ids = payments.where(F.upper(F.trim(F.col("status"))) == "DEFAULTED") \
        .where(F.col("loan_id").isNotNull()).select("loan_id").distinct() \
        .withColumn("_has_default", F.lit(True))
    cols = loans.columns
    joined = loans.join(defaulted_ids, on="loan_id", how="left")
    return joined.select(*[
        (F.when(F.col("_has_default"), "DEFAULTED").otherwise("ACTIVE").alias(c) if c == "loan_status"
         else F.col(c)) for c in cols])


def rule_risk_score(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Rule-based prior default risk per loan-borrower pair, from 0.05 up to at most 0.55.

    +0.10 for a band below 50k, +0.08 for unemployed or self-employed borrowers,
    +0.05 under 28, +0.06 for a rate above 15; comparisons are exact and a NULL
    adds nothing.
    """
    joined = skew_safe_join(loans.select("loan_id", "customer_id", "interest_rate"),
                            customers.select("customer_id", "income_band", "employment_type", "age"), "customer_id")

    def add(cond, amount):
        return F.when(cond, F.lit(amount).cast("decimal(3,2)")).otherwise(F.lit(0).cast("decimal(3,2)"))

    risk = (F.lit(0.05).cast("decimal(3,2)")
            + add(F.col("income_band").isin("<25k", "25k-50k"), 0.10)
            + add(F.col("employment_type").isin("Unemployed", "Self-Employed"), 0.08)
            + add(F.col("age") < 28, 0.05)
            + add(F.col("interest_rate") > 15, 0.06))
    return joined.select("loan_id", F.least(risk, F.lit(0.55).cast("decimal(3,2)")).cast("decimal(3,2)").alias("risk"))
