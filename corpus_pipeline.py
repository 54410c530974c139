"""Prepare a text corpus for training: the stages, in order, from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, and the folder that holds
the other tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanlens.llm import credentials, jobs, neardup, packing, toxicity
from loanlens.session import new_work_dir
from loanlens.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_scorer(spark, docs, folder), into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, null ids last.

    Rows are grouped by a key of their own, as ids may be null, repeated or carry several texts.
    """
    stored = new_work_dir(spark, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = neardup.near_duplicate_groups(rows, key="_row")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("group_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` brought in line."""
    found = credentials.find_secrets(docs, credentials.learn_formats(docs), into="_secrets")
    text = credentials.redacted(F.col("text"), F.col("_secrets"))
    hidden = found.withColumn("text", text)
    length = F.when(F.size("_secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return hidden.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens: one row per piece of a document with its ids and place."""
    return packing.pack_documents(docs, jobs.read_tokenizer(), length=jobs.SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each returns for the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stored = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
