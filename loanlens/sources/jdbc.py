"""Database tables over JDBC, for teams whose star schema lives in a relational database.

Credentials and the URL come from the caller. Reads can be split over a
numeric column so that executors read ranges in parallel; writes go in batches
from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table or ``(SELECT ...) alias`` from a database, optionally read in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               batch_size: int = 5000) -> None:
    """Insert a DataFrame into a database table in batches of ``batch_size`` rows per partition."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
