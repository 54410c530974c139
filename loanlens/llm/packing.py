"""Packing tokenised documents into fixed-length sequences with little padding.

Documents longer than a sequence are cut. The pieces are packed by their length
histogram, longest first, each length into the emptiest packs that still have room;
this needs one count per length, whatever the number of documents. Pieces then find
their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from loanlens.llm.tokens import UnitCache, small_batches, space_units
from loanlens.session import new_work_dir

#: Pieces of one length that one task numbers, about.
BLOCK_PIECES = 100_000
#: Words whose ids a Python worker keeps, from one task to the next.
WORDS = 300_000


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str):
    """A function from a text to its ids as little-endian unsigned 32-bit bytes."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    model, splitter = tokenizer.model, tokenizer.pre_tokenizer
    # Then letters, with or without a space before them, are one pre-token, which the model can merge by itself.
    is_plain = (tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex
                and all(token.special for token in tokenizer.get_added_tokens_decoder().values()))

    def encode(text: str) -> bytes:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_unit(unit: str) -> bytes:
        lines = unit.split("\n")
        if len(lines) > 1 and all(line[-1:].strip() for line in lines) and all(line[0].strip() for line in lines[1:]):
            # A line break without white space beside it is a token of its own.
            return marks["\n"].join([known(lines[0]), *map(first.__getitem__, lines[1:])])
        # No token joins a letter or digit to the mark that follows it.
        if unit[-1:] in (".", ",") and unit[-2:-1].isalnum():
            return known(unit[:-1]) + marks[unit[-1]]
        if is_plain and unit.removeprefix(" ").isalpha():
            # Byte-level vocabularies write a space as U+0120 and ASCII letters as themselves.
            word = unit.replace(" ", "\u0120") if unit.isascii() else splitter.pre_tokenize_str(unit)[0][0]
            ids = [token.id for token in model.tokenize(word)]
            return struct.pack(f"<{len(ids)}I", *ids)
        return encode(unit)

    def known(unit: str) -> bytes:
        return later[unit[1:]] if unit[:1] == " " else first[unit]

    marks = {mark: encode(mark) for mark in ".,\n"}
    first, later = UnitCache(encode_unit, limit=WORDS // 3), UnitCache(encode_unit, prefix=" ", limit=WORDS)

    def encode_text(text: str) -> bytes:
        units = space_units(text)
        if units is None:
            return encode(text)
        return first[units[0]] + b"".join(map(later.__getitem__, units[1:]))

    return encode_text


def cut_texts(batches: Iterator[pa.RecordBatch], encode: Callable[[str], bytes], length: int, end: bytes,
              keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts in batches of (key, text), a few documents' at a time."""
    for batch in small_batches(batches):
        rows = []
        for at, text in enumerate(batch["text"]):
            ids = encode(text.as_py() or "") + end
            total = len(ids) // 4
            for start in range(0, total, length):
                piece = ids[start * 4:(start + length) * 4]
                rows.append((at, start, len(piece) // 4, zlib.crc32(piece), total, piece if keep_ids else None))
        owner, *numbers, pieces = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch["key"].take(pa.array(owner)), *[pa.array(column, pa.int64()) for column in numbers],
             pa.array(pieces, pa.binary())], ["key", "start", "length", "ids_crc32", "doc_tokens", "ids"])


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer_json: str, length: int, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise each document, end it with ``end_id``, and cut it into pieces.

    Gives key, start, length, ids_crc32 and doc_tokens per piece, and with
    ``keep_ids`` the ids as bytes (little-endian unsigned 32-bit). A null text is an
    empty one, whose only id is ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, _encoder(shared.value), length, end, keep_ids)

    kind = docs.schema[key].dataType.simpleString()
    pieces = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .mapInArrow(cut, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"))
    return (pieces if keep_ids else pieces.drop("ids")).withColumnRenamed("key", key)


def pack_histogram(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in order) and how many sequences follow each.

    Lengths go longest first, each into the shortest packs that have room for it.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= size), default=None)
            if room is None:
                # A new pack stays the shortest with room until it is full of this length.
                each = min(length // size, left)
                packs = left // each
                by_room[length - each * size].append(((size,) * each, packs))
                left -= packs * each
                continue
            pattern, packs = by_room[room].pop()
            used = min(packs, left)
            by_room[room - size].append((pattern + (size,), used))
            if packs > used:
                by_room[room].append((pattern, packs - used))
            left -= used
    return [pack for packs in by_room.values() for pack in packs]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, offset): where pieces of each rank go."""
    places, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for pattern, packs in patterns:
        offset = 0
        for size in pattern:
            places[size].append((ranks[size], sequence, offset))
            ranks[size] += packs
            offset += size
        sequence += packs
    return {size: np.array(rows, "i8") for size, rows in places.items()}


def pack_pieces(pieces: DataFrame, key: str, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Pieces of equal length are ranked in blocks, so a length that most pieces have is
    no one task's work; only the histogram of lengths reaches the driver. The pieces
    are read several times: pass a stored table.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(pack_histogram(histogram, length)))
    blocks = max(1, -(-max(histogram.values(), default=1) // BLOCK_PIECES))
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(key, "start"), F.lit(blocks)))
    before = (blocked.groupBy("length", "_block").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_block"))
                          - F.col("count")).drop("count"))
    inside = Window.partitionBy("length", "_block").orderBy(key, "start", "ids_crc32")
    ranked = (blocked.withColumn("_rank", F.row_number().over(inside) - 1)
              .join(before, ["length", "_block"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_block", "_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(sizes), 2), "i8")
        size, rank = sizes.to_numpy(), ranks.to_numpy()
        for one in np.unique(size):
            mine, rows = size == one, places.value[one]
            row = rows[np.searchsorted(rows[:, 0], rank[mine], side="right") - 1]
            out[mine, 0] = row[:, 1] + rank[mine] - row[:, 0]
            out[mine, 1] = row[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                   length: int = 1024, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its sequence and offset.

    Every document appears, repeated rows each for themselves; null keys are kept,
    and other columns are left out. No documents give no rows. Pieces are stored in
    the shared folder first, so that texts are tokenised once.
    """
    folder = new_work_dir(docs.sparkSession, "pieces")
    token_pieces(docs, key, text, tokenizer_json, length, end_id, keep_ids).write.parquet(folder)
    return pack_pieces(docs.sparkSession.read.parquet(folder), key, length)
