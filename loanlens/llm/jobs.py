"""One job per operator: apply it, with production settings, to the tables of a folder.

Each takes (spark, folder), where the folder holds ``<table>.parquet``, and returns
one row per document, piece, vector or query with digests that sum up the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanlens.llm import ann, bpe, chat, credentials, neardup, packing, pii, sharding, toxicity, warc
from loanlens.session import new_work_dir
from loanlens.sources import read_table

#: Pieces of training sequences hold so many tokens.
SEQUENCE_TOKENS = 1024
SHARDS = 16


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with null texts as empty ones."""
    return read_table(spark, folder, "documents").withColumn("text", F.coalesce("text", F.lit("")))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat(
        s["kind"], F.lit(":"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string"))), ",")


def _base(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the patterned ones, all spans."""
    docs = _documents(spark, folder)
    found = credentials.find_secrets(docs, credentials.learn_formats(docs)).select("doc_id", "secrets")
    kinds, spans = ("assign", "access", "hex"), F.col("secrets")
    return found.select("doc_id", *[_count(spans, kind) for kind in kinds],
                        F.sha2(_spans_text(_base(spans, kinds)), 256).alias("base_sha256"),
                        _spans_text(spans).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the common kinds, all spans."""
    found = pii.find_personal_data(_documents(spark, folder)).select("doc_id", "personal_data")
    kinds, spans = ("email", "ip", "card", "phone"), F.col("personal_data")
    return found.select("doc_id", *[_count(spans, kind) for kind in kinds],
                        F.sha2(_spans_text(_base(spans, kinds)), 256).alias("base_sha256"),
                        _spans_text(spans).alias("spans"))


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of their id, whose labels are kept for testing."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxicity_scorer(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Scorer:
    """Train on the labelled documents outside the held-out quarter."""
    return toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity from 0 to 1, and whether it counts as toxic."""
    docs = _documents(spark, folder)
    scored = toxicity.score_toxicity(docs, toxicity_scorer(spark, docs, folder)).select("doc_id", "toxicity")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(tokenizers: str | None = None) -> str:
    """The tokenizer that packing uses, from the folder given or named by TOKENIZER_DIR."""
    with open(_tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences: one row per piece with its place."""
    return packing.pack_documents(_documents(spark, folder), read_tokenizer(tokenizers), length=SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest id."""
    return neardup.near_duplicate_groups(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded, then decoded again: the number of tokens and digests of both."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    encoded = bpe.encode_texts(_documents(spark, folder), ranks)
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards along a curve through language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, ["lang", "source", "size"], "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return ann.nearest(rows, rows.where(F.col("vec_id") % 100 == 0), "vec_id", "embedding", k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page archived as a WARC record and read back: its payload's size and digest, and its record."""
    archive = new_work_dir(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        F.col("key").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"),
        warc.header_value("WARC-Type").alias("record_type"),
        warc.record_key(warc.header_value("WARC-Refers-To")).alias("refers_to"), "intact",
        F.octet_length(warc.record_bytes()).cast("long").alias("record_bytes"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Conversations, one row per turn (conv_id, turn, role, text), formatted and read back.

    One row per conversation: its turns, the text that a model learns from, and the
    length of the formatted text.
    """
    records = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    chats = chat.format_turns(chat.join_turns(chat.to_turns(records), "conv_id", "turn"))
    turns = chat.read_turns(F.col("formatted"))
    learned = chats.select("conv_id", "formatted", turns.alias("turns"), F.array_join(
        chat.read_learned(F.col("formatted"), F.col("loss_mask")), "").alias("learned"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return learned.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
