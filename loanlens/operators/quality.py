"""Integrity checks of the star tables: keys, references, declared lengths and labels.

Checks return the violating rows or counts instead of raising, so a load can
report everything wrong with a batch at once. Children are aggregated by
their reference value before the anti-join to the parent, so a hot key (an
account that owns a tenth of all loans) is one row by the time it is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import income_band
from loanlens.schemas import DECLARED_LENGTHS, FOREIGN_KEYS, PRIMARY_KEYS, STAR_TABLES
from loanlens.session import new_work_dir


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(col: F.Column) -> F.Column:
    """A key as text: integers in decimal, dates as YYYY-MM-DD; NULL stays NULL."""
    return col.cast("string")


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and key value that is NULL or on two or more rows; n = rows with it."""
    out = []
    for name in STAR_TABLES:
        pk = PRIMARY_KEYS[name]
        counts = tables[name].groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
        bad = counts.where(F.col(pk).isNull() | (F.col("n") > 1))
        out.append(bad.select(F.lit(name).alias("table_name"), key_text(F.col(pk)).alias("key_value"),
                              F.col("n").cast("long")))
    return _union_all(out)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference and non-NULL value with no parent row; n = child rows carrying it."""
    out = []
    for child, col, parent, key in FOREIGN_KEYS:
        values = tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parents = tables[parent].select(F.col(key).alias(col))
        orphans = values.join(parents, on=col, how="left_anti")
        out.append(orphans.select(F.lit(f"{child}.{col}").alias("fk_name"), key_text(F.col(col)).alias("key_value"),
                                  F.col("n").cast("long")))
    return _union_all(out)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per star table, and dim_loan rows whose status is exactly DEFAULTED."""
    out = [tables[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")
           for name in STAR_TABLES]
    out.append(tables["dim_loan"].agg(F.count_if(F.col("loan_status") == "DEFAULTED").alias("n"))
               .select(F.lit("defaulted_loans").alias("metric"), "n"))
    return _union_all(out).select("metric", F.col("n").cast("long"))


def type_conformance_rejects(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table row and column whose string is longer than declared (in characters)."""
    out = []
    for name in STAR_TABLES:
        values = F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"),
                                    F.when(F.length(col) > limit, F.length(col)).alias("char_length"))
                           for col, limit in DECLARED_LENGTHS[name].items()])
        out.append(tables[name].where(too_long_flag(name)).select(
            F.lit(name).alias("table_name"), key_text(F.col(PRIMARY_KEYS[name])).alias("key_value"),
            F.inline(F.filter(values, lambda v: v["char_length"].isNotNull()))))
    return _union_all(out)


def too_long_flag(table: str) -> F.Column:
    """True when any declared string column of the row is longer than declared."""
    conds = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in DECLARED_LENGTHS[table].items()]
    return reduce(lambda a, b: a | b, conds)


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_work_dir(rows.sparkSession, "offenders")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def flag_rows(table: str, rows: DataFrame, key_universe: DataFrame,
              parents: dict[str, DataFrame]) -> DataFrame:
    """Add violation flags to ``rows`` of one table.

    ``key_universe`` holds every key value the rows' keys are checked against
    (the table itself, or the table plus already loaded rows), one row per
    occurrence; ``parents`` maps a parent table name to its rows. Adds
    ``_null_key``, ``_repeated_key``, ``_orphan`` and ``_too_long``.

    Rows are joined only to the sets of offending values (repeated keys, orphan
    references), found first on distinct values. Those sets are stored, so Spark knows
    their size before it plans the joins: they are normally small and broadcast, and
    the rows are not shuffled.
    """
    pk = PRIMARY_KEYS[table]
    repeated = key_universe.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("_key_n")) \
        .where(F.col("_key_n") > 1).select(pk, F.lit(True).alias("_repeated_key"))
    flagged = rows.join(_stored(repeated), on=pk, how="left")
    orphan = F.lit(False)
    for child, col, parent, key in FOREIGN_KEYS:
        if child != table:
            continue
        marker = f"_orphan_{col}"
        values = rows.where(F.col(col).isNotNull()).select(col).distinct()
        orphans = values.join(parents[parent].select(F.col(key).alias(col)), on=col, how="left_anti") \
            .withColumn(marker, F.lit(True))
        flagged = flagged.join(_stored(orphans), on=col, how="left")
        orphan = orphan | F.coalesce(F.col(marker), F.lit(False))
    return flagged.select(
        *rows.columns,
        F.col(pk).isNull().alias("_null_key"),
        F.coalesce(F.col("_repeated_key"), F.lit(False)).alias("_repeated_key"),
        orphan.alias("_orphan"),
        too_long_flag(table).alias("_too_long"),
    )


def _missing_values(rows: DataFrame, col: str, parents: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``col`` without a parent row."""
    return rows.where(F.col(col).isNotNull()).select(col).distinct().join(parents, on=col, how="left_anti")


def count_orphan_rows(table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row, ``orphans``: how many rows have a reference that lacks its parent.

    Rows are counted per value of the first reference before they meet its parents.
    Other references are calendar days: the few missing ones mark rows beforehand.
    """
    rows = tables[table]
    first, *others = [(col, tables[parent].select(F.col(key).alias(col)).distinct())
                      for child, col, parent, key in FOREIGN_KEYS if child == table]
    marked, mark = rows.select(first[0], *[col for col, _ in others]), F.lit(False)
    for col, parents in others:
        missing = _missing_values(rows, col, parents).withColumn(f"_no_{col}", F.lit(True))
        marked = marked.join(missing, on=col, how="left")
        mark = mark | F.col(f"_no_{col}").isNotNull()
    col, parents = first
    counts = marked.groupBy(col).agg(F.count(F.lit(1)).alias("_all"), F.count_if(mark).alias("_marked"))
    alone = F.col(col).isNotNull() & F.col("_parent").isNull()
    return counts.join(parents.withColumn("_parent", F.lit(True)), on=col, how="left").agg(
        F.coalesce(F.sum(F.when(alone, F.col("_all")).otherwise(F.col("_marked"))), F.lit(0)).alias("orphans"))


def star_audit_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, null_keys, repeated_keys, orphans and too_long counts (20 rows).

    All counts come from rows grouped by key or reference; no whole row is joined.
    """
    out = []
    references = {child for child, *_ in FOREIGN_KEYS}
    for name in STAR_TABLES:
        key = F.col(PRIMARY_KEYS[name])
        keys = tables[name].groupBy(key.alias("_key")).agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(too_long_flag(name)).alias("_long"))
        no_key = F.col("_key").isNull()
        counted = {"rows": F.col("_n"), "null_keys": F.when(no_key, F.col("_n")),
                   "repeated_keys": F.when(~no_key & (F.col("_n") > 1), F.col("_n")), "too_long": F.col("_long")}
        sums = keys.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(check) for check, value in counted.items()])
        parts = [(sums, list(counted))]
        if name in references:
            parts.append((count_orphan_rows(name, tables), ["orphans"]))
        else:
            parts[0] = (sums.withColumn("orphans", F.lit(0)), [*counted, "orphans"])
        for totals, checks in parts:
            out.append(totals.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
                F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("n")) for c in checks]))))
    return _union_all(out)


def income_band_recheck(dim_customer: DataFrame) -> DataFrame:
    """Borrowers whose stored band differs from the band their income implies (NULL band differs)."""
    expected = income_band(F.col("income"))
    return dim_customer.select("customer_id", "income", "income_band", expected.alias("expected_band")) \
        .where(~F.col("income_band").eqNullSafe(F.col("expected_band")))


def conform_types(df: DataFrame, schema, max_lengths: dict[str, int] | None = None):
    """Coerce columns to a declared schema; rows with a value that does not fit are rejected.

    Returns (rows, rejects): a value rejects its row when it is not NULL and the
    lenient cast gives NULL (overflow, bad text), or when a string is longer
    than declared.
    """
    max_lengths = max_lengths or {}
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    bad = F.lit(False)
    for f in schema.fields:
        bad = bad | (F.col(f.name).isNotNull() & casts[f.name].isNull())
        if f.name in max_lengths:
            bad = bad | F.coalesce(F.length(F.col(f.name).cast("string")) > max_lengths[f.name], F.lit(False))
    marked = df.withColumn("_reject", bad)
    rows = marked.where(~F.col("_reject")).select(*[casts[f.name].alias(f.name) for f in schema.fields])
    rejects = marked.where(F.col("_reject")).drop("_reject")
    return rows, rejects


def loan_status_recheck(dim_loan: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Loans whose stored status (trimmed, upper-cased) disagrees with the status their installments imply.

    Implied: DEFAULTED when any installment is defaulted, else ACTIVE. Defaulted
    loan ids are reduced to a distinct set before the join; a NULL stored status
    counts as disagreeing.
    """
    defaulted = fact_payments.where(F.upper(F.trim(F.col("status"))) == "DEFAULTED") \
        .where(F.col("loan_id").isNotNull()).select("loan_id").distinct().withColumn("_d", F.lit(True))
    implied = F.when(F.col("_d"), "DEFAULTED").otherwise("ACTIVE")
    return dim_loan.join(defaulted, on="loan_id", how="left").select(
        "loan_id", "loan_status", implied.alias("implied_status")) \
        .where(~F.upper(F.trim(F.col("loan_status"))).eqNullSafe(F.col("implied_status")))
