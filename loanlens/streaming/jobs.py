"""Incremental jobs over streams of export rows, loans, installments and applications.

Every job reads a file stream (a folder or glob of Parquet files), keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` into
per-batch folders named by the batch id, overwritten on replay. After a stop
the query restarts from its last committed batch; a batch that is replayed
rewrites the same folder, so no row is written twice. ``availableNow`` runs
process everything present and stop; the same code runs continuously with a
processing-time trigger.

Running aggregates and the ids of scored applications live in Spark's state store. Jobs
that must remember every row look it up in the tables of the batches before instead, so
memory doesn't grow with the feed. No Python runs per row or per group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators import kpis, normalize, staging
from loanlens.operators.model import DefaultModel
from loanlens.schemas import DIM_CUSTOMER, EXPORT_REQUIRED_COLUMNS, FACT_PAYMENTS
from loanlens.sources import keyed, read_loan_export


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def batch(self, name: str, batch_id: int) -> str:
        return f"{self.table(name)}/batch={batch_id}"


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream_writer, available_now: bool = True):
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    query = stream_writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All per-batch folders of a table written by a streaming job (empty when none yet)."""
    try:
        return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/batch=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _read_until(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows that the batches up to ``batch_id`` wrote into a table, with the number of their ``batch``.

    Files of later batches, which a stop may have left behind, are not read.
    """
    numbered = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(numbered).option("basePath", path).parquet(f"{path}/batch=*").where(F.col("batch") <= batch_id)


def _read_report(spark: SparkSession, paths: StreamPaths, when_empty: DataFrame) -> DataFrame:
    """The report of the newest finished batch, or the report over no rows when no batch has run yet.

    Every batch publishes into its own folder, so readers always find a whole report.
    """
    if spark.read.text(f"{paths.checkpoint}/commits").isEmpty():
        return when_empty
    reports = spark.read.option("basePath", paths.table("report")).parquet(f"{paths.table('report')}/batch=*")
    newest = reports.agg(F.max("batch")).first()[0]
    return reports.where(F.col("batch") == F.lit(newest)).drop("batch")


def _write_batch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# Borrower dimension from export rows.

CUSTOMER_CANDIDATE = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("issue_date", T.DateType()),
    T.StructField("loan_id", T.LongType()), T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DecimalType(12, 2)), T.StructField("income_band", T.StringType()),
    T.StructField("employment_type", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.DateType())])


def _customer_candidates(clean: DataFrame) -> DataFrame:
    """Each member's earliest loan within one batch, in dimension form, with its ordering key."""
    first = normalize.first_loan_per_borrower(clean.select("member_id", "loan_id", "issue_date", "annual_inc",
                                                           "emp_length", "addr_state"))
    return first.select(*normalize.borrower_rows(first), F.col("issue_date"), F.col("loan_id")) \
        .select(*[f.name for f in CUSTOMER_CANDIDATE.fields])


def earliest_candidates(candidates: DataFrame) -> DataFrame:
    """Per customer_id, the candidate with the earliest (issue_date, loan_id)."""
    rest = [c for c in candidates.columns if c != "customer_id"]
    best = candidates.groupBy("customer_id").agg(
        F.min_by(F.struct(*rest), F.struct("issue_date", "loan_id")).alias("c"))
    return best.select("customer_id", *[F.col(f"c.{c}").alias(c) for c in rest]).select(*candidates.columns)


def export_customers_stream(spark: SparkSession, source: str, out_root: str, source_schema: T.StructType,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            buckets: int = keyed.BUCKETS) -> DataFrame:
    """Upsert borrowers by customer_id as export rows arrive; quarantine rows that cannot be used.

    The customer table lies in hash buckets by customer_id. Each batch reduces its rows
    to one candidate per member and merges them into the buckets that they fall into; a
    member's row is replaced by an earlier loan only, so the table is the same whatever
    the arrival order. A batch that is replayed after a stop changes nothing.
    """
    paths = StreamPaths(out_root)
    raw = file_stream(spark, source, source_schema, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        export = read_loan_export(batch).persist()
        _write_batch(normalize.dropped_rows(export), paths.batch("quarantine", batch_id))
        keyed.merge_keyed(_customer_candidates(normalize.clean_loans(export)), paths.table("customers"), "customer_id",
                          earliest_candidates, batch_id, buckets)
        export.unpersist()

    _run(raw.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint), available_now)
    return keyed.read_keyed(spark, paths.table("customers"), CUSTOMER_CANDIDATE).select(*DIM_CUSTOMER.names)


def export_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_REQUIRED_COLUMNS + ("reason",)])
    return read_batches(spark, StreamPaths(out_root).table("quarantine"), schema)


# Report streams: running aggregates kept in the state store.

def payments_stream_delinquency(spark: SparkSession, source: str, out_root: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the DPD-bucket report current: bucket counts and amounts in state, report rewritten per batch."""
    paths = StreamPaths(out_root)
    staged = staging.stg_payments(file_stream(spark, source, FACT_PAYMENTS, max_files_per_trigger))
    running = kpis.bucket_counts(staged)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(kpis.delinquency_report(batch).coalesce(1), paths.batch("report", batch_id))

    _run(running.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", paths.checkpoint), available_now)
    empty = kpis.delinquency_report(kpis.bucket_counts(spark.createDataFrame([], staged.schema)))
    return _read_report(spark, paths, empty)


def loans_stream_default_rate_by_month(spark: SparkSession, source: str, out_root: str, schema: T.StructType,
                                       max_files_per_trigger: int | None = None,
                                       available_now: bool = True) -> DataFrame:
    """Keep the monthly default-rate report current; a late loan updates its month."""
    paths = StreamPaths(out_root)
    staged = staging.stg_loan(file_stream(spark, source, schema, max_files_per_trigger))
    running = kpis.monthly_counts(staged)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(kpis.monthly_default_rate(batch).coalesce(1), paths.batch("report", batch_id))

    _run(running.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", paths.checkpoint), available_now)
    empty = kpis.monthly_default_rate(kpis.monthly_counts(spark.createDataFrame([], staged.schema)))
    return _read_report(spark, paths, empty).orderBy("origination_month")


# Portfolio at risk: per-loan balance and delinquency held in state.

def payments_stream_portfolio_at_risk(spark: SparkSession, source: str, out_root: str,
                                      max_files_per_trigger: int | None = None,
                                      available_now: bool = True) -> DataFrame:
    """Keep portfolio at risk current from per-loan running balances and delinquency flags.

    The state store holds one (balance, ever past due) pair per loan_id (NULL ids
    form one loan, as in the batch report); a late row can turn its loan
    delinquent. After each batch the report is recomputed from the per-loan state.
    """
    paths = StreamPaths(out_root)
    staged = staging.stg_payments(file_stream(spark, source, FACT_PAYMENTS, max_files_per_trigger))
    per_loan = kpis.loan_balances(staged)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(kpis.portfolio_at_risk_from_balances(batch).coalesce(1), paths.batch("report", batch_id))

    _run(per_loan.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", paths.checkpoint), available_now)
    empty = kpis.portfolio_at_risk_from_balances(kpis.loan_balances(spark.createDataFrame([], staged.schema)))
    return _read_report(spark, paths, empty)


# Vintage curves from loans and installments that stream in side by side.

VINTAGE_COUNTS = T.StructType([
    T.StructField("vintage_month", T.DateType()), T.StructField("months_on_book", T.IntegerType()),
    T.StructField("loans_in_cohort", T.LongType()), T.StructField("cumulative_defaults", T.LongType())])
VINTAGE_ARRIVALS = T.StructType([
    T.StructField("loan_id", T.LongType()), T.StructField("_part", T.IntegerType()), T.StructField("_due_m", T.IntegerType()),
    T.StructField("_d", T.IntegerType()), T.StructField("vintage_month", T.DateType()),
    T.StructField("_orig_m", T.IntegerType()), T.StructField("source", T.StringType())])


def star_stream_vintage_analysis(spark: SparkSession, loan_source: str, payment_source: str, out_root: str,
                                 loan_schema: T.StructType, max_files_per_trigger: int | None = None,
                                 available_now: bool = True, spread: int = 8) -> DataFrame:
    """Keep the vintage curves current while loans and installments stream in, whichever comes first.

    A table keeps the months of every loan and installment row without a time limit, so a
    row meets its partners of the other table however late they come, and a loan row that
    arrives again counts its installments once more. A batch only counts the matches that
    it adds and sums them with the counts of the batch before; for its partners it reads
    the table of all earlier rows. The installments of one loan are spread over ``spread``
    parts, each with a copy of the loan's row, so that an account with very many postings
    doesn't fill one task; ``spread`` must stay the same over the life of a checkpoint.
    """
    paths = StreamPaths(out_root)
    pay = staging.stg_payments(file_stream(spark, payment_source, FACT_PAYMENTS, max_files_per_trigger))
    loan = staging.stg_loan(file_stream(spark, loan_source, loan_schema, max_files_per_trigger))
    part = F.pmod(F.xxhash64("payment_id", "due_date", "amount_paid"), F.lit(spread)).cast("int")
    arrivals = kpis.installment_months(pay, part.alias("_part"), F.lit("installments").alias("source")).unionByName(
        kpis.loan_months(loan).withColumn("source", F.lit("loans")), allowMissingColumns=True)

    def matches(installments: DataFrame, loans: DataFrame) -> DataFrame:
        due = installments.where("source = 'installments'").select("loan_id", "_part", "_due_m", "_d")
        booked = loans.where("source = 'loans'").select("loan_id", "vintage_month", "_orig_m") \
            .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        return kpis.vintage_matches(due, booked, "_part")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("source").parquet(paths.batch("arrivals", batch_id))
        arrived = _read_until(batch.sparkSession, paths.table("arrivals"), VINTAGE_ARRIVALS, batch_id)
        new, earlier = (arrived.where(F.col("batch") == batch_id), arrived.where(F.col("batch") < batch_id))
        counts = kpis.vintage_counts(matches(new, new))
        if batch_id:  # a batch starts only after the one before it has published
            counts = counts.unionByName(kpis.vintage_counts(matches(earlier, new))) \
                .unionByName(kpis.vintage_counts(matches(new, earlier))) \
                .unionByName(batch.sparkSession.read.schema(VINTAGE_COUNTS).parquet(paths.batch("report", batch_id - 1)))
        totals = counts.groupBy("vintage_month", "months_on_book").agg(
            *[F.sum(c).alias(c) for c in ("loans_in_cohort", "cumulative_defaults")])
        _write_batch(kpis.vintage_report(totals).coalesce(1), paths.batch("report", batch_id))

    _run(arrivals.writeStream.foreachBatch(publish).option("checkpointLocation", paths.checkpoint), available_now)
    empty = kpis.vintage_report(spark.createDataFrame([], VINTAGE_COUNTS))
    return _read_report(spark, paths, empty).orderBy(F.col("vintage_month").asc_nulls_first(),
                                                     F.col("months_on_book").asc_nulls_first())


# Clean ledger from an installment feed.

def payments_stream_dedup(spark: SparkSession, source: str, out_root: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep one copy of each distinct installment row; quarantine conflicting re-postings.

    A conflicting re-posting is a distinct row whose payment_id is shared with
    another distinct row; all such rows are quarantined (and stay in the
    ledger). The ledger itself tells which rows have come before: each batch looks
    its rows and payment ids up in the whole ledger, so a batch costs more as the
    ledger grows, but holds no row in memory. Returns (ledger, quarantine).
    """
    paths = StreamPaths(out_root)
    cols = [f.name for f in FACT_PAYMENTS.fields]
    feed = file_stream(spark, source, FACT_PAYMENTS, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Copies are rare: rows are dealt out first, so that no task keeps all rows of its files to find them.
        rows = batch.repartition(*cols).dropDuplicates(cols)
        if batch_id:
            row_hash = F.xxhash64(*cols).alias("_hash")
            earlier = _read_until(session, paths.table("ledger"), FACT_PAYMENTS, batch_id - 1).select(*cols, row_hash)
            known = earlier.join(batch.select(row_hash).distinct(), on="_hash", how="left_semi").select(*cols)
            same = [rows[c].eqNullSafe(known[c]) for c in cols]
            rows = rows.join(known, on=same, how="left_anti")
        _write_batch(rows, paths.batch("ledger", batch_id))
        ledger = _read_until(session, paths.table("ledger"), FACT_PAYMENTS, batch_id)
        ids = ledger.where((F.col("batch") == batch_id) & F.col("payment_id").isNotNull()).select("payment_id").distinct()
        # Count variants from the id column alone; fetch whole rows only for conflicted ids.
        conflicted = ledger.select("payment_id").join(ids, on="payment_id", how="left_semi") \
            .groupBy("payment_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("payment_id")
        _write_batch(ledger.join(conflicted, on="payment_id", how="left_semi").select(*cols),
                     paths.batch("quarantine", batch_id))

    _run(feed.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint), available_now)
    ledger = read_batches(spark, paths.table("ledger"), FACT_PAYMENTS)
    quarantine = read_batches(spark, paths.table("quarantine"), FACT_PAYMENTS).dropDuplicates(cols)
    return ledger, quarantine


# Application scoring.

def score_applications_stream(spark: SparkSession, source: str, out_root: str, schema: T.StructType,
                              model: DefaultModel, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> DataFrame:
    """Score each application once as it arrives; resubmitted ids are skipped across batches.

    No event-time watermark is used, so late applications are never dropped;
    the seen-id state lives in the state store.
    """
    paths = StreamPaths(out_root)
    apps = file_stream(spark, source, schema, max_files_per_trigger).dropDuplicates(["application_id"])
    scored = apps.withColumn("age", F.coalesce("age", F.lit(0))) \
        .withColumn("income", F.coalesce("income", F.lit(0))) \
        .select("application_id", model.probability().alias("default_probability"))

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.batch("scores", batch_id))

    _run(scored.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint),
         available_now)
    return read_batches(spark, paths.table("scores"),
                        T.StructType([T.StructField("application_id", T.LongType()),
                                      T.StructField("default_probability", T.DoubleType())]))
