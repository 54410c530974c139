"""CSV records whose quoted fields hold line breaks, read from parts of files by many tasks.

Spark reads such files one task each, as a line break may or may not end a record. Here
every file is read in splits. A line begins a record if the number of quotes before it is
even, so the quotes of each split, summed up in file order, tell each split how it starts.
Each task then joins the lines of its own splits, and only records that a split border
cuts travel to be put together; Spark's CSV parser then reads them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.session import new_work_dir


def _splits(lines: DataFrame) -> DataFrame:
    """One row per split of a file: whether it starts inside a quoted field, and its number in file order."""
    rows, last, before = [], None, 0
    counted = lines.groupBy("file", "start").agg(F.sum("quotes").alias("quotes")).collect()
    for number, split in enumerate(sorted(counted)):
        before = before if split.file == last else 0
        rows.append((split.file, split.start, number, before % 2))
        last, before = split.file, before + split.quotes
    return lines.sparkSession.createDataFrame(rows, "file string, start long, split long, inside long")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each record, in the order in which a task reads them.

    Records count from 1 in each split; 0 is the rest of one from an earlier split.
    """
    held = None  # the latest record, which the next batch may go on with
    for batch in batches:
        if pc.any(pc.is_null(batch["split"])).as_py():
            raise RuntimeError("the files or their splits changed while they were read")
        rows = pa.Table.from_batches([batch.append_column("number", pa.array(np.zeros(len(batch), "i8")))])
        rows = pa.concat_tables([held, rows]) if held else rows
        if not len(rows):
            continue
        split, inside, quotes, number = (rows[c].to_numpy() for c in ("split", "inside", "quotes", "number"))
        value, odd = rows["value"].combine_chunks(), quotes % 2
        starts = np.flatnonzero(np.diff(split, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(rows)]):
            own = odd[start:end]
            within = (inside[start] + np.cumsum(own) - own) % 2
            numbers = number[start] + np.cumsum(within == 0)
            first = np.flatnonzero(np.diff(numbers, prepend=-1))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([*first, end - start], pa.int32()),
                                                            value.slice(start, end - start)), "\n")
            done = pa.table({"split": np.full(len(first), split[start]), "number": numbers[first], "record": texts,
                             "open": np.add.reduceat(own, first) % 2 == 1})
            if end == len(rows):
                at = first[-1]
                held = pa.table({"value": texts[-1:], "quotes": [int(own[at:].sum())], "split": [int(split[start])],
                                 "inside": [int(within[at])], "number": [int(numbers[at] - (within[at] == 0))]})
                last, done = done[-1:], done[:-1]
            yield from done.to_batches()
    if held:
        yield from last.to_batches()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record (``record``) and whether it is the first of its file (``header``).

    Quotes inside quoted fields must be doubled, and unquoted fields must hold none.
    Blank lines between records are left out. The records are stored once, under the
    session's shared folder.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).cast("long").alias("quotes"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    splits = _splits(lines)
    stored = new_work_dir(spark, "records")
    (lines.join(F.broadcast(splits), ["file", "start"], "left").select("value", "quotes", "split", "inside")
     .mapInArrow(_join_lines, "split long, number long, record string, open boolean").write.parquet(stored))
    pieces = spark.read.parquet(stored).join(F.broadcast(splits.drop("inside")), "split")

    is_cut = (F.col("number") == 0) | F.col("open")  # at most two pieces of each split
    order = ["split", "number"]
    beginning = F.sum((F.col("number") > 0).cast("long")).over(Window.partitionBy("file").orderBy(*order))
    parts = F.sort_array(F.collect_list(F.struct(*order, "start", "record")))
    cut = pieces.where(is_cut).withColumn("of", beginning).groupBy("file", "of").agg(parts.alias("parts")).select(
        F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["number"].alias("number"),
        F.array_join(F.transform("parts", lambda p: p["record"]), "\n").alias("record"))
    records = pieces.where(~is_cut).select("start", "number", "record").unionByName(cut)
    record = F.regexp_replace("record", "\r$", "")
    return records.select(record.alias("record"), ((F.col("start") == 0) & (F.col("number") == 1)).alias("header")) \
        .where("record <> ''")


def read_csv_in_splits(spark: SparkSession, path: str, schema: T.StructType, options: dict) -> DataFrame:
    """Headered CSV files with the columns of ``schema``, which follow the order of the fields."""
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {name: str(value).lower() if isinstance(value, bool) else value for name, value in options.items()}
    records = csv_records(spark, path).where(~F.col("header"))
    parsed = records.select(F.from_csv("record", fields, options | {"multiLine": "true", "header": "false"}).alias("row"))
    return parsed.select("row.*")
