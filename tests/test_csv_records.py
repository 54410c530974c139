"""CSV files cut at any byte, against the csv module; all texts are made up for the tests."""

import csv
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.sources import read_raw_csv

PIECES = ["a", "ä😀", '"', ",", "\n", "\r\n", " ", "\n\n", '",\n"', "long text without a break " * 4]


@pytest.fixture()
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(path, rows, newline):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=newline).writerows(rows)


@pytest.mark.parametrize("seed, newline", [(1, "\n"), (2, "\r\n"), (3, "\n")])
def test_no_record_is_lost_at_a_border(spark, tiny_splits, seed, newline):
    chance, folder = random.Random(seed), Path(tempfile.mkdtemp(prefix="csv-"))
    header, expected = ["id", "free text", "note"], []
    for number in range(3):
        rows = [[f"{number}-{i}", *("".join(chance.choices(PIECES, k=chance.randrange(9))) for _ in range(2))]
                for i in range([40, 0, 25][number])]
        write(folder / f"part-{number}.csv", [header, *rows], newline)
        expected += rows
    read = read_raw_csv(spark, str(folder))
    assert read.columns == header
    assert spark.read.text(str(folder)).rdd.getNumPartitions() > 10
    assert sorted([value or "" for value in row] for row in read.collect()) == sorted(expected)


def test_a_record_longer_than_several_splits(spark, tiny_splits):
    path = Path(tempfile.mkdtemp(prefix="csv-")) / "export.csv"
    long = "line, with \"quotes\"\n" * 60
    write(path, [["id", "text"], ["1", "x"], ["2", long], ["3", "\n"], ["4", long]], "\n")
    assert {r.id: r.text for r in read_raw_csv(spark, str(path)).collect()} == {"1": "x", "2": long, "3": "\n", "4": long}
    assert read_raw_csv(spark, str(path)).where(F.col("id") == "3").count() == 1


def test_records_are_joined_without_a_shuffle_of_their_text(spark, tiny_splits):
    """Only records that a split border cuts may travel."""
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    rows = [[str(i), "a,\nb " * (i % 5)] for i in range(500)]
    write(folder / "part-0.csv", [["id", "text"], *rows], "\n")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        read = read_raw_csv(spark, str(folder))
        assert sorted((r.id, r.text or "") for r in read.collect()) == sorted(map(tuple, rows))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    whole = read._jdf.queryExecution().optimizedPlan().toString().split("Union")[1]
    assert "Window" not in whole.split("Aggregate")[0]
