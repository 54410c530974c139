"""Tables with one row per key, kept current by merges that rewrite only the hash buckets they touch.

A table is a folder with one folder of files per merge and, under ``versions``, a list
per merge of which folder holds each bucket. A merge writes new files for its buckets and
then publishes a new list, so readers see a merge whole or not at all, and a merge that is
repeated after a stop changes nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hash buckets of a table. Buckets should stay far smaller than a task's memory, and
#: outnumber the keys of a usual merge where merges are to rewrite little.
BUCKETS = 32
_VERSION = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("folder", T.StringType())])


def _lists(path: str) -> str:
    return f"{path.rstrip('/')}/versions"


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the last finished merge, -1 if there is none. Lists files but reads none."""
    try:
        files = spark.read.schema(_VERSION).parquet(_lists(path)).inputFiles()
    except Exception as err:  # no merge yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return -1
        raise
    return max((int(re.search(r"/version=(\d+)/", file)[1]) for file in files), default=-1)


def _folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Where each bucket lies in the newest version; at most one row per bucket."""
    version = newest_version(spark, path)
    if version < 0:
        return {}
    return {r.bucket: r.folder for r in spark.read.schema(_VERSION).parquet(f"{_lists(path)}/version={version}").collect()}


def _rows(spark: SparkSession, path: str, schema: T.StructType, folders: dict[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{f}/bucket={b}" for b, f in folders.items()])


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the table's newest version; none before the first merge."""
    return _rows(spark, path, schema, _folders(spark, path))


def merge_keyed(changes: DataFrame, path: str, key: str, reduce: Callable[[DataFrame], DataFrame], version: int,
                buckets: int = BUCKETS) -> None:
    """Merge rows into the table as version number ``version``.

    ``reduce`` takes stored and new rows together and returns one row per key with the
    same columns. Only buckets that hold keys of ``changes`` are read and written.
    Versions are numbered upwards; one that exists already is left as it is. ``buckets``
    must stay the same over the life of a table.
    """
    spark, schema = changes.sparkSession, changes.schema
    if version <= newest_version(spark, path):
        return
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    changes = changes.persist()  # read twice: for its buckets, then for its rows
    touched = {r[0] for r in changes.select(bucket).distinct().collect()}
    stored = _folders(spark, path)
    current = _rows(spark, path, schema, {b: f for b, f in stored.items() if b in touched})
    folder = f"merge={version}-{uuid.uuid4().hex[:12]}"
    (reduce(current.unionByName(changes)).withColumn("bucket", bucket).repartition("bucket").sortWithinPartitions("bucket", key)
     .write.partitionBy("bucket").parquet(f"{path.rstrip('/')}/{folder}"))
    changes.unpersist()
    lists = stored | dict.fromkeys(touched, folder)
    spark.createDataFrame(sorted(lists.items()), _VERSION).coalesce(1).write.parquet(f"{_lists(path)}/version={version}")
