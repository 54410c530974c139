"""Column expressions for long texts and arrays whose cost grows in proportion to their size.

A Spark string is read from its start to find a position, and appending to an array
copies it. Both are done here within small pieces, so neither adds up over a long row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Characters of one piece of a text, and numbers of one piece of an array.
PIECE = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """For each number of an array, the sum up to and with it. An empty array gives an empty one."""
    def append(totals, number):
        return F.array_append(totals, F.coalesce(F.get(totals, F.size(totals) - 1), F.lit(0)) + number)

    def total(array):
        return F.aggregate(array, F.array().cast("array<int>"), append)

    def join(pieces):
        ends = total(F.transform(pieces, lambda p: F.coalesce(F.get(p, F.size(p) - 1), F.lit(0))))
        return let(ends, lambda e: F.flatten(F.transform(pieces, lambda piece, i: let(
            F.coalesce(F.get(e, i - 1), F.lit(0)), lambda before: F.transform(piece, lambda t: t + before)))))

    return let(numbers, lambda all_: let(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / PIECE).cast("int")),
                    lambda i: total(F.slice(all_, i * PIECE + 1, F.lit(PIECE)))), join))


def pieces(text: Column) -> Column:
    """The text cut into pieces for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end``, counted from 0, of a text cut by ``pieces``."""
    first = F.floor(start / PIECE).cast("int")
    near = F.slice(parts, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), start - first * PIECE + 1, end - start)
