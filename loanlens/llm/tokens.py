"""Helpers of the operators that read texts in Python: small batches, and splits that no token crosses."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

#: Documents whose texts a Python worker takes out of a batch at a time.
ROWS = 1_000

#: A space between white space, or between white space and the end. Byte-level BPE
#: joins such spaces into one run, so a text that has one can't be cut at every space.
_RUN = re.compile(r" (?=\s|\Z)(?<=\s )")


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows in order, in slices of at most ``ROWS``, so that few texts are Python strings at once.

    Workers outlive their tasks, so memory that Arrow keeps for later is given back after each batch.
    """
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)
        del batch
        pa.default_memory_pool().release_unused()


def space_units(text: str) -> list[str] | None:
    """Cut a text before every space, dropping that space; None if a token may cross a cut.

    The split pattern of byte-level BPE never joins a space to what stands before
    it, apart from runs of white space. All units but the first start with the space.
    """
    return None if _RUN.search(text) else text.split(" ")


class UnitCache(dict):
    """What ``encode`` gives for each unit, so a repeated unit is encoded once.

    ``prefix`` goes before each unit. The cache starts anew after ``limit`` entries,
    which bounds its memory and changes no result.
    """

    def __init__(self, encode, prefix: str = "", limit: int = 1_200_000):
        self.encode, self.prefix, self.limit = encode, prefix, limit

    def __missing__(self, unit: str):
        if len(self) >= self.limit:
            self.clear()
        self[unit] = found = self.encode(self.prefix + unit)
        return found
