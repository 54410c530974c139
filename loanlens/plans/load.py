"""All-or-nothing loads of the star tables into Parquet targets.

A target folder holds one folder per table, an index of the loaded keys and a commit
log. Every load writes its rows and keys into folders of its own and then adds one entry
to the log. Readers only see what the log names, so a load that stops midway leaves
nothing behind, and a rerun writes no row twice. (On a lakehouse format with multi-table
transactions the log is replaced by its commit.)

Each creation of the star starts a new generation. Entries name the creation that they
belong to, so what is part of the star depends on no clock. Loads into one target must
not run at the same time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.quality import flag_rows
from loanlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STAR_SCHEMAS, STAR_TABLES
from loanlens.session import new_work_dir

#: Hash buckets of the key index. An append reads only those that its keys and references
#: fall into; a star of billions of rows wants thousands of them.
KEY_BUCKETS = 32
_COMMITS, _KEYS = "_commits", "_keys"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("generation", T.LongType()), T.StructField("creation", T.StringType()),
    T.StructField("key_buckets", T.IntegerType()), T.StructField("folder", T.StringType()),
    T.StructField("batch_id", T.StringType())])
REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_in", T.LongType()),
    T.StructField("violations", T.LongType()), T.StructField("rows_written", T.LongType())])
#: Why a row is set aside, by the flag that ``flag_rows`` gives it.
REFUSALS = {"_null_key": "null_key", "_repeated_key": "repeated_key", "_orphan": "no_parent", "_too_long": "too_long"}


@dataclass(frozen=True)
class StarState:
    """What a target holds: its newest creation, and the batch that each of its folders belongs to."""

    generation: int = 0
    creation: str = ""
    key_buckets: int = KEY_BUCKETS
    folders: dict[str, str | None] = field(default_factory=dict)


def star_state(spark: SparkSession, target: str) -> StarState:
    """Read the commit log, which has one small row per load."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{target.rstrip('/')}/{_COMMITS}/*").collect()
    except Exception as err:  # no commit log yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return StarState()
        raise
    newest = max(log, key=lambda r: (r.generation, r.creation))
    own = sorted((r.batch_id or "", r.folder) for r in log if r.creation == newest.creation)
    # Two runs of one batch may both have come to their commit; the first folder stands for it.
    first = {batch_id or folder: (folder, batch_id or None) for batch_id, folder in reversed(own)}
    return StarState(newest.generation, newest.creation, newest.key_buckets, dict(first.values()))


def _new_folder() -> str:
    return uuid.uuid4().hex


def _commit(spark: SparkSession, target: str, star: StarState, folder: str, batch_id: str | None) -> None:
    row = spark.createDataFrame([(star.generation, star.creation, star.key_buckets, folder, batch_id)], _COMMIT_SCHEMA)
    row.coalesce(1).write.parquet(f"{target.rstrip('/')}/{_COMMITS}/{folder}")


def _next_star(spark: SparkSession, target: str, folder: str, key_buckets: int) -> StarState:
    return StarState(star_state(spark, target).generation + 1, folder, key_buckets)


def _table_path(target: str, table: str, folder: str) -> str:
    return f"{target.rstrip('/')}/{table}/batch={folder}"


def _stored_rows(spark: SparkSession, target: str, table: str, folders, more: tuple = ()) -> DataFrame:
    """Rows of the folders, refused ones among them, which ``refused`` marks."""
    schema = T.StructType([*STAR_SCHEMAS[table].fields, *more, T.StructField("refused", T.BooleanType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{target.rstrip('/')}/{table}")
            .parquet(*[_table_path(target, table, f) for f in folders]).select(*schema.names))


def read_target(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The loaded rows of one target table."""
    return _stored_rows(spark, target, table, star_state(spark, target).folders).where(~F.col("refused")).drop("refused")


def read_refused(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The distinct rows that ``rebuild_star`` set aside, with how often each came and why it was refused."""
    more = (T.StructField("copies", T.LongType()), T.StructField("reasons", T.ArrayType(T.StringType())))
    return (_stored_rows(spark, target, table, star_state(spark, target).folders, more)
            .where("refused").drop("refused"))


def _bucket(key: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _index_keys(spark: SparkSession, target: str, star: StarState, folder: str) -> None:
    """Add the keys of a folder's loaded rows to the index."""
    for table, key in PRIMARY_KEYS.items():
        rows = _stored_rows(spark, target, table, [folder]).where(~F.col("refused"))
        (rows.select(key, _bucket(F.col(key), star.key_buckets).alias("bucket")).repartition("bucket")
         .sortWithinPartitions("bucket", key).write.partitionBy("bucket")
         .parquet(f"{target.rstrip('/')}/{_KEYS}/{table}/batch={folder}"))


def _touched_buckets(batch: dict[str, DataFrame], buckets: int) -> dict[str, set[int]]:
    """Per table, the buckets into which the batch's keys and its references to the table fall."""
    uses = [(table, table, key) for table, key in PRIMARY_KEYS.items()]
    uses += [(parent, child, column) for child, column, parent, _ in FOREIGN_KEYS]
    found = None
    for table, source, column in uses:
        # One row of at most ``buckets`` numbers each.
        rows = batch[source].where(F.col(column).isNotNull()).agg(
            F.collect_set(_bucket(F.col(column), buckets)).alias("buckets")).select(F.lit(table).alias("table"), "buckets")
        found = rows if found is None else found.unionByName(rows)
    touched: dict[str, set[int]] = {table: set() for table in PRIMARY_KEYS}
    for row in found.collect():
        touched[row["table"]] |= set(row["buckets"])
    return touched


def _known_keys(spark: SparkSession, target: str, star: StarState, batch: dict[str, DataFrame],
                without: str | None) -> dict[str, DataFrame] | None:
    """Loaded keys per table from the buckets that the batch touches; None if nothing is loaded."""
    folders = [f for f, batch_id in star.folders.items() if batch_id and batch_id != without]
    if not folders:
        return None
    known = {}
    for table, buckets in _touched_buckets(batch, star.key_buckets).items():
        key = PRIMARY_KEYS[table]
        root = f"{target.rstrip('/')}/{_KEYS}/{table}"
        schema = T.StructType([STAR_SCHEMAS[table][key], T.StructField("bucket", T.IntegerType())])
        known[table] = (spark.read.schema(schema).option("basePath", root)
                        .parquet(*[f"{root}/batch={f}" for f in folders])
                        .where(F.col("bucket").isin(sorted(buckets))).select(key))
    return known


def create_star(spark: SparkSession, target: str, key_buckets: int = KEY_BUCKETS) -> None:
    """Create the four typed target tables, empty; rows loaded earlier are no longer part of them.

    Files of earlier generations stay until someone clears the folder.
    """
    folder = _new_folder()
    for table in STAR_TABLES:
        spark.createDataFrame([], STAR_SCHEMAS[table]).write.parquet(f"{_table_path(target, table, folder)}/refused=false")
    _commit(spark, target, _next_star(spark, target, folder, key_buckets), folder, None)


def _conform(df: DataFrame, table: str) -> DataFrame:
    schema = STAR_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_batch(batch: dict[str, DataFrame], known: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per table of the batch: rows_in and rows with at least one violation.

    ``known`` has the keys that are loaded already. Keys are checked against the batch
    plus these, references against parents in either; only batch rows are counted.
    """
    keys = {table: batch[table].select(key) for table, key in PRIMARY_KEYS.items()}
    parents = keys if known is None else {table: keys[table].unionByName(known[table]) for table in keys}
    out = None
    for table, key in PRIMARY_KEYS.items():
        universe = keys[table]
        if known is not None:
            # Only keys that the batch has too can repeat one of its keys.
            universe = universe.unionByName(known[table].join(keys[table].distinct(), on=key, how="left_semi"))
        flagged = flag_rows(table, batch[table], universe, parents)
        violated = F.greatest(*REFUSALS)
        agg = flagged.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(violated).alias("violations")) \
            .select(F.lit(table).alias("table_name"), F.col("rows_in").cast("long"),
                    F.col("violations").cast("long"))
        out = agg if out is None else out.unionByName(agg)
    return out


def _write_if_clean(spark: SparkSession, batch: dict[str, DataFrame], known: dict[str, DataFrame] | None, target: str,
                    star: StarState, batch_id: str | None) -> DataFrame:
    """Check the batch, write it if no row violates, and report the four tables' counts."""
    report_rows = check_batch(batch, known).collect()
    clean = all(r.violations == 0 for r in report_rows)
    if clean and (batch_id is None or batch_id not in star.folders.values()):
        folder = _new_folder()
        for table in STAR_TABLES:
            batch[table].write.parquet(f"{_table_path(target, table, folder)}/refused=false")
        _index_keys(spark, target, star, folder)
        _commit(spark, target, star, folder, batch_id or folder)
    result = [(r.table_name, r.rows_in, r.violations, r.rows_in if clean else 0) for r in report_rows]
    return spark.createDataFrame(result, REPORT_SCHEMA)


def load_star(tables: dict[str, DataFrame], target: str, batch_id: str | None = None) -> DataFrame:
    """Load the four tables into empty targets after key, reference and length checks; all or nothing.

    A target that holds rows already is refused, so that no load is doubled; create it
    anew first, or append. A load that names the batch of an earlier, finished one
    writes nothing more. The per-table counts (four small rows) are the only data
    brought to the driver.
    """
    spark = next(iter(tables.values())).sparkSession
    star = star_state(spark, target)
    if any(loaded and loaded != batch_id for loaded in star.folders.values()):
        raise ValueError(f"{target} holds loaded rows; create the star anew or append to it")
    batch = {t: _conform(tables[t], t) for t in STAR_TABLES}
    return _write_if_clean(spark, batch, None, target, star, batch_id)


def append_star_batch(batch_tables: dict[str, DataFrame], target: str, batch_id: str | None = None) -> DataFrame:
    """Append a batch to loaded targets, checking incoming and existing rows together; all or nothing.

    Tables that the batch lacks get no rows. Of the loaded rows only their keys are read,
    from the buckets that the batch touches. An append that names the batch of an
    earlier, finished one is checked against the other batches and writes nothing more.
    """
    spark = next(iter(batch_tables.values())).sparkSession
    star = star_state(spark, target)
    batch = {t: _conform(batch_tables[t], t) if t in batch_tables else spark.createDataFrame([], STAR_SCHEMAS[t])
             for t in STAR_TABLES}
    known = _known_keys(spark, target, star, batch, without=batch_id)
    return _write_if_clean(spark, batch, known, target, star, batch_id)


def append_star_batches(batches: list[dict[str, DataFrame]], target: str, name: str) -> DataFrame:
    """Append batches in turn, each whole or not at all; their reports, with the number of the batch.

    Batches are known by ``name`` and their number, from 1. A rerun under the same name
    after a stop goes on where it stopped and writes none of them twice.
    """
    reports = None
    for number, tables in enumerate(batches, start=1):
        report = append_star_batch(tables, target, batch_id=f"{name}-{number}").select(F.lit(number).alias("batch"), "*")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def rebuild_star(tables: dict[str, DataFrame], target: str, key_buckets: int = KEY_BUCKETS) -> DataFrame:
    """Create the star anew from every sound row of the tables, and set the other rows aside.

    Rows equal in all columns count as one. A row is refused if its key is null or also
    on a different row, if a string is longer than declared, or if a reference finds no
    parent that was loaded, so children of refused rows are refused too. The new star
    replaces the old one at once when all tables are written; until then, and after a
    stop, the old one stays. ``read_refused`` gives the rows set aside.

    Reports per table: rows_in, repeats (beyond the first of equal rows), quarantined
    and rows_stored.
    """
    spark = next(iter(tables.values())).sparkSession
    folder, staged = _new_folder(), new_work_dir(spark, "rebuild")
    report = None
    for table in STAR_TABLES:  # parents come before their children
        rows = _conform(tables[table], table)
        # Stored, as keys, references and whole rows are read one after the other.
        rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{staged}/{table}")
        distinct = spark.read.parquet(f"{staged}/{table}")
        parents = {parent: _stored_rows(spark, target, parent, [folder]).where(~F.col("refused"))
                   for child, _, parent, _ in FOREIGN_KEYS if child == table}
        reasons = F.filter(F.array(*[F.when(F.col(flag), reason) for flag, reason in REFUSALS.items()]), F.isnotnull)
        (flag_rows(table, distinct, distinct, parents).select(*distinct.columns, reasons.alias("reasons"))
         .withColumn("refused", F.size("reasons") > 0).write.partitionBy("refused").parquet(_table_path(target, table, folder)))
        counts = _stored_rows(spark, target, table, [folder], (T.StructField("copies", T.LongType()),)).agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_in"), F.count(F.lit(1)).alias("n"),
            F.count_if("refused").alias("quarantined")).select(
            F.lit(table).alias("table_name"), "rows_in", (F.col("rows_in") - F.col("n")).alias("repeats"), "quarantined",
            (F.col("n") - F.col("quarantined")).alias("rows_stored"))
        report = counts if report is None else report.unionByName(counts)
    star = _next_star(spark, target, folder, key_buckets)
    _index_keys(spark, target, star, folder)
    _commit(spark, target, star, folder, folder)
    return report
