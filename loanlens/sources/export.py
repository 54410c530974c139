"""The raw loan export of a lending platform, read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.schemas import EXPORT_REQUIRED_COLUMNS, MISSING_VALUE_TOKENS
from loanlens.sources.records import read_csv_in_splits


class MissingColumnsError(ValueError):
    """The export lacks required columns; the message names every one."""


def select_required(raw: DataFrame, required=EXPORT_REQUIRED_COLUMNS) -> DataFrame:
    """Check that every required column exists, then keep only those, in order."""
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"loan export is missing required columns: {', '.join(missing)}")
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in required])


def null_missing_tokens(df: DataFrame, tokens=MISSING_VALUE_TOKENS) -> DataFrame:
    """A value exactly equal to a missing-value token becomes NULL; matching is exact."""
    token_list = [F.lit(t) for t in tokens]
    return df.select(*[
        F.when(F.col(c).isin(*token_list), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        for c in df.columns
    ])


def read_loan_export(raw: DataFrame) -> DataFrame:
    """Required export columns as text, with missing-value tokens turned into NULL."""
    return null_missing_tokens(select_required(raw))


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A headered CSV export with all of its columns as text.

    Quoted fields may hold commas, quotes and line breaks; large files are shared among
    tasks all the same. Without ``multiline`` the text isn't searched for records first,
    and a record that a line break cuts fails the read.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
    if not multiline:
        return reader.option("mode", "FAILFAST").option("columnPruning", False).csv(path)
    columns = reader.option("multiLine", True).csv(path).schema  # reads one header only
    return read_csv_in_splits(spark, path, columns, {"escape": '"'})


def read_raw_loans(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The required columns of a headered loan-export CSV, missing-value tokens turned into NULL."""
    return read_loan_export(read_raw_csv(spark, path, multiline))
