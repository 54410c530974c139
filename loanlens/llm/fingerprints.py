"""Fingerprints of texts from closed syncmers.

A stretch of ``k`` characters is chosen if the smallest hash among its inner
stretches of ``s`` characters stands at either end. The choice depends on the
stretch alone, so equal passages choose equal anchors wherever they stand, and every
``k - s`` neighbouring stretches hold at least one: two texts that share a passage of
``2 * k - s - 1`` characters share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Short enough that any shared passage of 26 characters leaves a common anchor.
STRETCH, INNER = 16, 5
#: Rows whose anchors are held at a time.
_HELD = 128

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 1_000_003


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return x ^ (x >> np.uint64(32))


def _window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` codes, joined from runs of powers of two."""
    out, done, run, size = None, 0, codes, 1
    while True:
        if width & size:
            if out is None:
                out = run[:len(codes) - size + 1]
            else:
                n = len(codes) - done - size + 1
                out = out[:n] * np.uint64(pow(_BASE, size, 2**64)) + run[done:done + n]
            done += size
        if done == width:
            return _mixed(out)
        run = run[:-size] * np.uint64(pow(_BASE, size, 2**64)) + run[size:]
        size *= 2


def syncmers(text: str, k: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (code points) and 32-bit hashes of a text's closed syncmers.

    A text too short to hold one has itself as its only anchor; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8") + np.uint64(1)
    if not len(codes):
        return np.empty(0, "i8"), np.empty(0, "u4")
    if len(codes) < k:
        return syncmers(text, len(codes), len(codes))
    inner = _window_hashes(codes, s)
    least, span, width = inner, 1, k - s + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    n = len(least)
    at = np.flatnonzero((least == inner[:n]) | (least == inner[width - 1:width - 1 + n]))
    if not len(at):
        return syncmers(text, len(codes), len(codes))
    return at, (_window_hashes(codes, k)[at] >> np.uint64(32)).astype("u4")


def passages(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], k: int) -> tuple[float, np.ndarray]:
    """How alike two fingerprints are, and the passages that their texts share.

    The likeness is the share of the distinct anchors that both have; 1 if neither has
    any. Common anchors at the same distance from each other in both texts make a
    passage: its start in either text and its length. Of repeated anchors the first counts.
    """
    common, mine, other = np.intersect1d(a[1], b[1], return_indices=True)
    total = len(np.unique(a[1])) + len(np.unique(b[1])) - len(common)
    if not len(common):
        return float(total == 0), np.empty((0, 3), "i4")
    order = np.argsort(a[0][mine])
    here, there = a[0][mine][order], b[0][other][order]
    # Within an equal passage the next anchor begins before the last one ends.
    new = np.diff(there - here, prepend=len(here)) != 0
    new[0], new[1:] = True, new[1:] | (np.diff(here) > k)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(here)) - 1
    return len(common) / total, np.column_stack([here[first], there[first], here[last] + k - here[first]]).astype("i4")


def _lists(parts: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0] + [len(p) for p in parts], dtype="i4"), values)


def _joined(parts: list[np.ndarray], kind: str) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts]).astype(kind)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Few texts at a time, as their anchors take more memory than they do."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), _HELD):
            yield batch[start:start + _HELD]


def add_fingerprint(docs: DataFrame, text: str = "text", into: str = "anchors",
                    k: int = STRETCH, s: int = INNER) -> DataFrame:
    """Add a text's anchors, an array of (position, hash) in order of position.

    Null texts count as empty and have no anchors. Rows and other columns stay; a
    column named ``into`` is replaced.
    """
    @F.arrow_udf("array<struct<position:int,hash:long>>")
    def anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            # One text at a time is a Python string, so a slice costs little more than its bytes.
            found = [syncmers(value.as_py() or "", k, s) for value in texts]
            yield _lists([at for at, _ in found], pa.StructArray.from_arrays(
                [_joined([at for at, _ in found], "i4"), _joined([h for _, h in found], "i8")], ["position", "hash"]))

    return docs.withColumn(into, anchors(F.col(text)))


def compare_texts(docs: DataFrame, text: str, others: list[str], into: str = "compared",
                  k: int = STRETCH, s: int = INNER) -> DataFrame:
    """Add how a text's fingerprint compares with those of other texts in the same row.

    An array with one struct for ``text`` itself and each of ``others``: fingerprint
    (four bytes of hash per anchor, in order of position), likeness from 0 to 1, and the
    passages shared with ``text`` (start, other_start, length). Null texts are empty.
    Rows and other columns stay; a column named ``into`` is replaced.
    """
    @F.arrow_udf("array<struct<fingerprint:binary,likeness:double,"
                 "passages:array<struct<start:int,other_start:int,length:int>>>>")
    def compared(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for rows in _slices(batches):
            prints, alike, shared = [], [], []
            for row in zip(*(rows.field(i) for i in range(len(others) + 1))):
                values = [value.as_py() or "" for value in row]
                # Neighbouring rows often have a text in common.
                known = {value: known[value] if value in known else syncmers(value, k, s) for value in values}
                for value in values:
                    likeness, found = passages(known[values[0]], known[value], k)
                    prints.append(known[value][1].astype(">u4").tobytes())
                    alike.append(likeness)
                    shared.append(found)
            table = np.concatenate([np.empty((0, 3), "i4"), *shared])
            spans = pa.StructArray.from_arrays([np.ascontiguousarray(c) for c in table.T], ["start", "other_start", "length"])
            facts = pa.StructArray.from_arrays([pa.array(prints, "binary"), pa.array(alike, "double"), _lists(shared, spans)],
                                               ["fingerprint", "likeness", "passages"])
            yield pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype="i4") * (len(others) + 1), facts)

    return docs.withColumn(into, compared(F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate([text, *others])])))
