"""Byte-level BPE over a corpus, encoding each distinct word once.

Texts fall into blocks. Each block lists its distinct words (pre-tokens), the lists
meet by hash of the word, every word is encoded once, and its ids go back to the
blocks that have it, where texts are put together again by position. Lists travel
sorted and compressed, so a frequent word costs one entry per block.
"""

from __future__ import annotations

import functools
import io
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.tokens import UnitCache, space_units

#: How the byte-level vocabulary splits a text before merging: contractions, words,
#: numbers, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of one block, about; a longer text is a block of its own.
BLOCK_CHARS = 20_000_000
#: Units between spaces whose ids are kept while a block is put together.
UNITS = 50_000


def _packed(**columns) -> bytes:
    table = pa.table(columns)
    out = io.BytesIO()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


@functools.lru_cache(maxsize=2)
def _splitter():
    return regex.compile(PATTERN).findall


@functools.lru_cache(maxsize=2)
def _encoding(ranks: tuple[bytes, ...]):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={token: i for i, token in enumerate(ranks)})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows with their block's number, the same whenever the same rows come in."""
    first = TaskContext.get().partitionId() << 32
    chars = 0
    for batch in batches:
        ends = chars + np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False), dtype="i8")
        parts = ends // BLOCK_CHARS
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(parts)]):
            yield first + int(parts[start]), batch.slice(start, end - start)
        chars = int(ends[-1]) if len(ends) else chars


def _words(texts: pa.Array, split) -> set[str]:
    """The distinct pre-tokens of some texts."""
    first, later, words = set(), set(), set()
    for value in texts:
        text = value.as_py()
        units = space_units(text)
        if units is None:
            words.update(split(text))
        else:
            first.add(units[0])
            later.update(units[1:])
    words.update(chain.from_iterable(map(split, first)))
    words.update(chain.from_iterable(split(" " + unit) for unit in later))
    return words


def encode_texts(docs: DataFrame, ranks: tuple[bytes, ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each row's whole text: ``key`` and ``ids``, one row per input row.

    ``ranks`` are the vocabulary's tokens in order of rank. The ids equal those of
    encoding the text alone, without special tokens. A null text counts as empty and
    has no ids; other columns are left out. The input is read twice; should it come
    in another order the second time, words that a block then misses are encoded on
    the spot.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(ranks)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def list_words(batches):
        split = _splitter()

        def listed(block, words):
            by_bucket = [[] for _ in range(buckets)]
            for word in words:
                by_bucket[zlib.crc32(word.encode()) % buckets].append(word)
            rows = [{"bucket": i, "block": block, "data": _packed(word=sorted(own))}
                    for i, own in enumerate(by_bucket) if own]
            return pa.RecordBatch.from_pylist(rows, pa.schema(
                [("bucket", pa.int32()), ("block", pa.int64()), ("data", pa.binary())]))

        last, words = None, set()
        for block, batch in _blocks(batches):
            if last is not None and block != last:
                yield listed(last, words)
                words = set()
            last = block
            words |= _words(batch["text"], split)
        if words:
            yield listed(last, words)

    def encode_words(lists: pd.DataFrame) -> pd.DataFrame:
        encode = _encoding(vocabulary.value).encode_ordinary
        ids: dict[str, np.ndarray] = {}
        out = []
        for block, data in zip(lists["block"], lists["data"]):
            words = _unpacked(data)["word"].to_pylist()
            for word in words:
                if word not in ids:
                    ids[word] = np.array(encode(word), "<u4").tobytes()
            out.append((block, _packed(word=words, ids=[ids[w] for w in words])))
        return pd.DataFrame(out, columns=["block", "data"])

    def pack_texts(batches):
        for block, batch in _blocks(batches):
            keys = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["key"])
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), keys,
                                              pa.array([_packed(text=batch["text"])], pa.binary())],
                                             ["block", "keys", "data"])

    def put_together(texts: pa.Table, lists: pa.Table) -> pa.Table:
        encode, split = _encoding(vocabulary.value).encode_ordinary, _splitter()
        ids = UnitCache(lambda word: np.array(encode(word), "<u4").tobytes(), limit=2**62)
        for data in lists["data"]:
            table = _unpacked(data.as_py())
            ids.update(zip(table["word"].to_pylist(), table["ids"].to_pylist()))

        def joined(unit):
            return b"".join(map(ids.__getitem__, split(unit)))

        first, later = UnitCache(joined, limit=UNITS), UnitCache(joined, prefix=" ", limit=UNITS)
        found, ends = bytearray(), [0]
        for data in texts["data"]:
            for value in chain.from_iterable(_unpacked(data.as_py())["text"].chunks):
                units = space_units(value.as_py())
                if units is None:
                    found += joined(value.as_py())
                else:
                    found += first[units[0]]
                    found += b"".join(map(later.__getitem__, units[1:]))
                ends.append(len(found) // 4)
        keys = pa.concat_arrays([k.flatten() for k in texts["keys"].chunks])
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(found)])
        return pa.table({"key": keys, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})

    lists = (source.select("text").mapInArrow(list_words, "bucket int, block long, data binary")
             .groupBy("bucket").applyInPandas(encode_words, "block long, data binary"))
    texts = source.mapInArrow(pack_texts, f"block long, keys array<{kind}>, data binary")
    return (texts.groupBy("block").cogroup(lists.groupBy("block"))
            .applyInArrow(put_together, f"key {kind}, ids array<int>").withColumnRenamed("key", key))


def decode_ids(encoded: DataFrame, ranks: tuple[bytes, ...], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for, from the vocabulary's table of token bytes.

    No ids, or null ones, give no bytes. An id outside the vocabulary is an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(values: pd.Series) -> pd.Series:
        token = table.value.__getitem__
        return values.map(lambda v: b"" if v is None else b"".join(map(token, v.tolist())))

    return encoded.withColumn(into, decoded(F.col(ids)))


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a ``.tiktoken`` rank file, in order of rank."""
    import base64

    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return tuple(token for _, token in ranked)
