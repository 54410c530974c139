"""Star-table storage: Parquet as the default, headered CSV for exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.schemas import STAR_SCHEMAS
from loanlens.sources.records import read_csv_in_splits


# Headered CSV that keeps padded text as it is (Spark trims it on write by default),
# writes NULL as an empty field and an empty string as "".
_CSV_OPTIONS = {"header": True, "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False, "escape": '"'}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite") -> str:
    """Write a table as Parquet; overwriting makes a rerun after a stop give the same table."""
    path = table_path(folder, name)
    df.write.mode(mode).parquet(path)
    return path


def read_star_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four star tables from headered CSV files ``<folder>/<table>.csv``.

    Columns are read with the declared types, dates included; a value that does
    not fit its type fails the read. Large files are shared among tasks.
    """
    return {name: read_csv_in_splits(spark, f"{folder.rstrip('/')}/{name}.csv", schema, _CSV_OPTIONS | {"mode": "FAILFAST"})
            for name, schema in STAR_SCHEMAS.items()}


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a headered CSV folder with no index column; values are written as they are."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path
