"""The export job: a raw loan export in, the four star tables out.

The job plans every output from one cleaned frame, writes each table with
overwrite (so a rerun after a stop gives the same tables), and reports the row
counts of what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators import ledger, normalize
from loanlens.operators.matching import match_rows
from loanlens.session import materialize
from loanlens.sources import read_loan_export, write_table
from loanlens.sources.export import read_raw_csv
from loanlens.sources.tables import read_table, write_csv

EXPORT_AS_OF = dt.date(2016, 1, 1)


def star_from_export(raw_export: DataFrame, as_of: dt.date = EXPORT_AS_OF) -> dict[str, DataFrame]:
    """The four star tables (lazy) from a raw export. Fails first if required columns are missing."""
    export = read_loan_export(raw_export)
    clean = materialize(normalize.clean_loans(export))
    return {
        "dim_customer": normalize.build_dim_customer(clean),
        "dim_loan": normalize.build_dim_loan(clean),
        "fact_payments": ledger.reconstruct_ledger(clean, as_of),
        "dim_date": normalize.export_calendar(clean, as_of),
    }


def table_counts_report(spark, out_dir: str) -> DataFrame:
    """Row counts of the written star tables and the number of defaulted loans."""
    loans = read_table(spark, out_dir, "dim_loan")
    parts = [
        read_table(spark, out_dir, "dim_customer").agg(F.count(F.lit(1)).alias("n")).select(F.lit("customers").alias("metric"), "n"),
        loans.agg(F.count(F.lit(1)).alias("n")).select(F.lit("loans").alias("metric"), "n"),
        loans.agg(F.count_if(F.col("loan_status") == "DEFAULTED").alias("n"))
        .select(F.lit("defaulted_loans").alias("metric"), "n"),
        read_table(spark, out_dir, "fact_payments").agg(F.count(F.lit(1)).alias("n")).select(F.lit("payments").alias("metric"), "n"),
        read_table(spark, out_dir, "dim_date").agg(F.count(F.lit(1)).alias("n")).select(F.lit("dates").alias("metric"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("n").cast("long"))


def export_to_star(raw_export: DataFrame, out_dir: str, as_of: dt.date = EXPORT_AS_OF) -> DataFrame:
    """Write dim_customer, dim_loan, fact_payments and dim_date under ``out_dir``; report counts."""
    tables = star_from_export(raw_export, as_of)
    for name in ("dim_customer", "dim_loan", "fact_payments", "dim_date"):
        write_table(tables[name], out_dir, name)
    return table_counts_report(raw_export.sparkSession, out_dir)


def csv_to_star(raw_export: DataFrame, out_dir: str, as_of: dt.date = EXPORT_AS_OF) -> DataFrame:
    """Write a raw export as headered CSV, read it back, and build the star from what was read.

    Adds two counts to those of the star: ``records`` read, and how many of them are
    ``intact``, equal to a written one in every column. Repeats count; NULL and empty
    text, which CSV can't tell apart, are equal.
    """
    columns = raw_export.columns
    read = read_raw_csv(raw_export.sparkSession, write_csv(raw_export, f"{out_dir.rstrip('/')}/loan_export.csv"))

    def texts(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])

    found = match_rows(texts(raw_export), texts(read))
    report = raw_export.sparkSession.createDataFrame(
        [("records", found.right), ("intact", found.equal)], "metric string, n long")
    return report.unionByName(export_to_star(read, out_dir, as_of))


def quarantine_dropped_rows(raw_export: DataFrame, out_dir: str) -> DataFrame:
    """Write the export rows that never reach the star, with their reason, and read them back."""
    dropped = normalize.dropped_rows(read_loan_export(raw_export))
    write_table(dropped, out_dir, "export_dropped_rows")
    return read_table(raw_export.sparkSession, out_dir, "export_dropped_rows")
