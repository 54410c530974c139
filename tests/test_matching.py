"""Matching rows of two tables; the rows are made up for the tests."""

import pytest

from loanlens.operators import matching

SCHEMA = "a string, b string, n int"
ROWS = [("x", None, 1), (None, "x", 1), ("", None, 1), (None, None, None), ("x", "y", 2), ("x", "y", 2)]


@pytest.mark.parametrize("changed, equal", [
    ([], 6),
    ([(0, (None, "x", 1))], 5),  # NULL moves to the other column
    ([(2, (None, None, 1))], 5),  # empty text becomes NULL
    ([(4, ("x", "y", 3)), (5, ("x", "y", 1))], 4),  # sums stay
    ([(3, ("x", "y", 2))], 5),  # one repeat more
])
def test_each_row_matches_one_equal_row_at_most(spark, changed, equal):
    other = list(ROWS)
    for at, row in changed:
        other[at] = row
    found = matching.match_rows(spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(other[::-1], SCHEMA))
    assert found == (6, 6, equal)


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert matching.match_rows(none, none) == (0, 0, 0)
    assert matching.match_rows(spark.createDataFrame(ROWS, SCHEMA), none) == (6, 0, 0)
