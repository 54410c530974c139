"""All-or-nothing loads and appends, CSV round trips and type conformance, on rows built here."""

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanlens.operators import quality
from loanlens.plans import export_job, load
from loanlens.schemas import DIM_CUSTOMER, DIM_DATE, DIM_LOAN, FACT_PAYMENTS, STAR_SCHEMAS
from loanlens.sources import read_raw_csv, read_star_csv, write_csv

D = dt.date
M = Decimal


def _star(spark, customers, loans, dates, payments):
    return {"dim_customer": spark.createDataFrame(customers, DIM_CUSTOMER),
            "dim_loan": spark.createDataFrame(loans, DIM_LOAN),
            "dim_date": spark.createDataFrame(dates, DIM_DATE),
            "fact_payments": spark.createDataFrame(payments, FACT_PAYMENTS)}


def _dates(days):
    return [(D(2021, 1, d), d, 1, "Jan", 1, 2021, "FY2021-Q1") for d in days]


@pytest.fixture()
def clean_batch(spark):
    return _star(spark,
                 [(1, 30, M("1.00"), "<25k", "Salaried", "North", D(2020, 1, 1))],
                 [(10, 1, "Auto", M("100.00"), M("5.00"), 12, D(2021, 1, 1), "ACTIVE")],
                 _dates([1, 2]),
                 [(100, 10, D(2021, 1, 2), None, M("10.00"), M("0.00"), 0, "PAID")])


def _report(df):
    return {r.table_name: (r.rows_in, r.violations, r.rows_written) for r in df.collect()}


def test_clean_load_then_repeat_append(spark, clean_batch):
    target = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, target)
    assert load.read_target(spark, target, "dim_loan").count() == 0
    first = _report(load.load_star(clean_batch, target))
    assert first == {"dim_customer": (1, 0, 1), "dim_loan": (1, 0, 1), "dim_date": (2, 0, 2),
                     "fact_payments": (1, 0, 1)}
    assert load.read_target(spark, target, "dim_date").count() == 2
    # The same batch again: every row repeats a loaded key, so nothing is written.
    second = _report(load.append_star_batch(clean_batch, target))
    assert second == {"dim_customer": (1, 1, 0), "dim_loan": (1, 1, 0), "dim_date": (2, 2, 0),
                      "fact_payments": (1, 1, 0)}
    assert load.read_target(spark, target, "fact_payments").count() == 1


def test_append_references_existing_parents(spark, clean_batch):
    target = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, target)
    load.load_star(clean_batch, target)
    batch = _star(spark, [], [(11, 1, "Auto", M("50.00"), M("5.00"), 12, D(2021, 1, 1), "ACTIVE")], [],
                  [(101, 11, D(2021, 1, 1), None, M("1.00"), M("0.00"), 0, "PAID")])
    report = _report(load.append_star_batch(batch, target))
    assert report["dim_loan"] == (1, 0, 1) and report["fact_payments"] == (1, 0, 1)
    assert load.read_target(spark, target, "dim_loan").count() == 2


def test_one_violation_blocks_every_table(spark):
    target = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, target)
    bad = _star(spark,
                [(1, 30, M("1.00"), "<25k", "x" * 31, "North", D(2020, 1, 1))],
                [(10, 1, "Auto", M("100.00"), M("5.00"), 12, D(2021, 1, 1), "ACTIVE"),
                 (11, 99, "Auto", M("100.00"), M("5.00"), 12, D(2021, 1, 1), "ACTIVE")],
                _dates([1]),
                [(None, 10, D(2021, 1, 5), None, M("1.00"), M("0.00"), 0, "PAID")])
    report = _report(load.load_star(bad, target))
    assert report == {"dim_customer": (1, 1, 0), "dim_loan": (2, 1, 0), "dim_date": (1, 0, 0),
                      "fact_payments": (1, 1, 0)}
    assert all(load.read_target(spark, target, t).count() == 0 for t in STAR_SCHEMAS)


def test_csv_round_trip(spark, clean_batch):
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, df in clean_batch.items():
        write_csv(df, f"{folder}/{name}.csv")
    back = read_star_csv(spark, folder)
    for name, df in clean_batch.items():
        assert back[name].schema == STAR_SCHEMAS[name]
        assert sorted(map(tuple, back[name].collect())) == sorted(map(tuple, df.collect()))


def test_conform_types_rejects_overflow_and_long_strings(spark):
    raw = spark.createDataFrame([("1", "12.5", "ok"), ("2", "1000", "ok"), ("3", "x", "ok"),
                                 ("4", "1.0", "too long text")], "loan_id string, interest_rate string, loan_type string")
    schema = STAR_SCHEMAS["dim_loan"]
    subset = type(schema)([f for f in schema.fields if f.name in ("loan_id", "interest_rate", "loan_type")])
    rows, rejects = quality.conform_types(raw, subset, {"loan_type": 5})
    assert sorted(r.loan_id for r in rows.collect()) == [1]
    assert sorted(r.loan_id for r in rejects.collect()) == ["2", "3", "4"]
    assert rows.schema["interest_rate"].dataType == schema["interest_rate"].dataType


def test_primary_key_text_of_dates(spark):
    tables = _star(spark, [], [], _dates([1, 1]), [])
    got = [tuple(r) for r in quality.check_primary_keys(tables).collect()]
    assert got == [("dim_date", "2021-01-01", 2)]
    assert quality.check_foreign_keys(tables).where(F.col("n") > 0).count() == 0


def test_read_raw_loans_csv(spark):
    from loanlens.sources import read_raw_loans
    # A made-up export file: an extra column, quoted commas, tokens that mean missing and near-misses that do not.
    folder = tempfile.mkdtemp(prefix="raw-")
    header = ("id,member_id,loan_amnt,term,int_rate,installment,grade,issue_d,loan_status,purpose,annual_inc,"
              "emp_length,addr_state,last_pymnt_d,desc")
    lines = [header,
             '1,,3600, 36 months,10.65%,120.00,B,Dec-11,Fully Paid,car,24999.99,10+ years,CA,Mar-12,"new car, used"',
             '2,n/a,6000, 60 months,NA,,C,Dec-11,Charged Off,,NULL, NA,PR,,plain']
    with open(f"{folder}/loans.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.id: r for r in read_raw_loans(spark, f"{folder}/loans.csv").collect()}
    assert set(rows["1"].asDict()) == {"id", "member_id", "loan_amnt", "term", "int_rate", "installment", "issue_d",
                                     "loan_status", "purpose", "annual_inc", "emp_length", "addr_state",
                                     "last_pymnt_d"}
    assert rows["1"].member_id is None and rows["1"].term == " 36 months"
    assert rows["2"].member_id is None and rows["2"].int_rate is None and rows["2"].annual_inc is None
    assert rows["2"].emp_length == " NA" and rows["2"].installment is None


def test_star_csv_round_trip_keeps_dirty_values(spark, data_root):
    folder = tempfile.mkdtemp(prefix="csv-star-")
    tables = {name: spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in STAR_SCHEMAS}
    for name, df in tables.items():
        write_csv(df, f"{folder}/{name}.csv")
    back = read_star_csv(spark, folder)
    for name, df in tables.items():
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0, name


def test_a_second_load_is_refused_and_create_star_empties(spark, clean_batch):
    target = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, target)
    load.load_star(clean_batch, target)
    with pytest.raises(ValueError, match="holds loaded rows"):
        load.load_star(clean_batch, target)
    load.create_star(spark, target)
    assert load.read_target(spark, target, "dim_loan").count() == 0
    load.load_star(clean_batch, target, batch_id="again")
    rows = load.read_target(spark, target, "dim_loan").count()
    load.load_star(clean_batch, target, batch_id="again")  # a rerun after the commit
    assert load.read_target(spark, target, "dim_loan").count() == rows == clean_batch["dim_loan"].count()


def test_loaded_rows_depend_on_no_clock(spark, clean_batch, monkeypatch):
    target = tempfile.mkdtemp(prefix="target-")
    for _ in range(3):
        load.create_star(spark, target)
    # Names of folders are random; those of later loads may sort before that of the creation.
    monkeypatch.setattr(load, "_new_folder", lambda: "0")
    load.load_star(clean_batch, target)
    assert load.read_target(spark, target, "dim_date").count() == 2


def _rows(spark, target, table):
    return sorted(map(str, load.read_target(spark, target, table).collect()))


@pytest.fixture()
def dirty_star(spark):
    """Repeats, a shared and a missing key, a long text, and children of all of them; made up for the tests."""
    def customer(key, kind="Salaried"):
        return key, 30, M("1.00"), "<25k", kind, "North", D(2020, 1, 1)

    def loan(key, owner):
        return key, owner, "Auto", M("100.00"), M("5.00"), 12, D(2021, 1, 1), "ACTIVE"

    def payment(key, loan_id, day=1, paid="0.00"):
        return key, loan_id, D(2021, 1, day), None, M("10.00"), M(paid), 0, "PAID"

    return _star(spark,
                 [customer(1), customer(1), customer(2), customer(2, "Retired"), customer(3, "x" * 31), customer(None)],
                 [loan(10, 1), loan(11, 2), loan(12, 3), loan(13, None), loan(14, 99)], _dates([1, 2]),
                 [payment(100, 10), payment(101, 11), payment(102, None), payment(103, 10, day=9),
                  payment(104, 13), payment(104, 13, paid="1.00"), payment(105, 13), payment(105, 13)])


def test_rebuild_keeps_sound_rows_and_sets_the_others_aside(spark, dirty_star, clean_batch):
    target = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, target)
    load.load_star(clean_batch, target)
    expected = {"dim_customer": (6, 1, 4, 1), "dim_loan": (5, 0, 3, 2), "dim_date": (2, 0, 0, 2),
                "fact_payments": (8, 1, 4, 3)}
    seen = []
    for _ in range(2):  # the second run replaces the rows of the first
        report = load.rebuild_star(dirty_star, target)
        assert {r.table_name: tuple(r)[1:] for r in report.collect()} == expected
        seen.append([_rows(spark, target, table) for table in STAR_SCHEMAS])
    assert seen[0] == seen[1]
    assert {r.payment_id for r in load.read_target(spark, target, "fact_payments").collect()} == {100, 102, 105}
    refused = {(r.payment_id, r.copies, *r.reasons) for r in load.read_refused(spark, target, "fact_payments").collect()}
    assert refused == {(101, 1, "no_parent"), (103, 1, "no_parent"), (104, 1, "repeated_key")}
    sound = {table: load.read_target(spark, target, table) for table in STAR_SCHEMAS}
    assert sound["dim_loan"].schema == DIM_LOAN
    other = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, other)
    assert all(r.violations == 0 for r in load.load_star(sound, other).collect())


def test_a_stopped_rebuild_leaves_the_old_star(spark, dirty_star, clean_batch, monkeypatch):
    target = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, target)
    load.load_star(clean_batch, target)
    before = [_rows(spark, target, table) for table in STAR_SCHEMAS]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(load, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            load.rebuild_star(dirty_star, target)
    assert [_rows(spark, target, table) for table in STAR_SCHEMAS] == before
    load.rebuild_star(dirty_star, target)
    assert load.read_target(spark, target, "dim_loan").count() == 2


def test_rebuild_of_empty_tables(spark):
    target = tempfile.mkdtemp(prefix="target-")
    report = load.rebuild_star(_star(spark, [], [], [], []), target).collect()
    assert [tuple(r)[1:] for r in report] == [(0, 0, 0, 0)] * 4
    assert load.read_target(spark, target, "dim_date").collect() == []


def _batches(star):
    loans, payments = star["dim_loan"], star["fact_payments"]
    old, new = F.col("loan_id") == 10, F.col("loan_id") == 13
    return [star | {"dim_loan": loans.where(old), "fact_payments": payments.where(old | F.col("loan_id").isNull())},
            {"dim_loan": loans, "fact_payments": payments.where(new)}, {"fact_payments": payments.where(new)},
            {"dim_loan": loans.where(new), "fact_payments": payments.where(new)}]


def test_batches_in_turn_with_a_stop_midway(spark, dirty_star, monkeypatch):
    source, target = tempfile.mkdtemp(prefix="target-"), tempfile.mkdtemp(prefix="target-")
    load.rebuild_star(dirty_star, source)
    batches = _batches({table: load.read_target(spark, source, table) for table in STAR_SCHEMAS})
    load.create_star(spark, target, key_buckets=3)
    commit, done = load._commit, []

    def commit_once(*args):
        if done:
            raise KeyboardInterrupt
        done.append(commit(*args))

    with monkeypatch.context() as patched:
        patched.setattr(load, "_commit", commit_once)
        with pytest.raises(KeyboardInterrupt):
            load.append_star_batches(batches, target, "feed")
    assert load.read_target(spark, target, "dim_loan").count() == 1
    for _ in range(2):  # goes on after the stop; then does nothing more
        report = {(r.batch, r.table_name): tuple(r)[2:] for r in load.append_star_batches(batches, target, "feed").collect()}
        assert len(report) == 16
        written = {number: sum(r[2] for (n, _), r in report.items() if n == number) for number in range(1, 5)}
        assert written == {1: 6, 2: 0, 3: 0, 4: 2}
        assert report[2, "dim_loan"] == (2, 1, 0) or report[2, "dim_loan"] == (2, 2, 0)
        assert report[3, "fact_payments"] == (1, 1, 0) and report[3, "dim_date"] == (0, 0, 0)
        assert [_rows(spark, target, table) for table in STAR_SCHEMAS] == [_rows(spark, source, table) for table in STAR_SCHEMAS]


def test_an_append_reads_only_the_key_buckets_that_it_touches(spark, clean_batch):
    target = tempfile.mkdtemp(prefix="target-")
    load.create_star(spark, target, key_buckets=50)
    many = spark.range(1_000, 3_000).select(F.col("id").alias("customer_id"), F.lit("North").alias("region"))
    load.load_star(clean_batch | {"dim_customer": clean_batch["dim_customer"].unionByName(many, allowMissingColumns=True)}, target)
    one = {"dim_loan": clean_batch["dim_loan"].withColumn("loan_id", F.lit(11))}
    star = load.star_state(spark, target)
    batch = {t: one.get(t, spark.createDataFrame([], STAR_SCHEMAS[t])) for t in STAR_SCHEMAS}
    known = load._known_keys(spark, target, star, batch, None)
    assert 0 < known["dim_customer"].count() < 200
    assert {r.table_name: tuple(r)[1:] for r in load.append_star_batch(one, target).collect()}["dim_loan"] == (1, 0, 1)


def test_raw_csv_keeps_line_breaks_in_quotes(spark):
    path = Path(tempfile.mkdtemp(prefix="csv-")) / "export.csv"
    # Made up: one free text spans two lines.
    path.write_text('id,desc,term\n1,"first, line\nsecond ""line""",36 months\n2,short,60 months\n')
    rows = read_raw_csv(spark, str(path)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", 'first, line\nsecond "line"', "36 months"), ("2", "short", "60 months")]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw_csv(spark, str(path), multiline=False).collect()


def test_star_from_csv_equals_the_star_from_the_table(spark, data_root):
    export = spark.read.parquet(f"{data_root}/odd/loan_export.parquet")
    # Made up: free texts in quotes, with a comma and a line break at each space.
    broken = F.concat(F.lit('"'), F.replace("desc", F.lit(" "), F.lit(",\n")), F.lit('"'))
    altered = export.select(broken.alias("desc"), *[c for c in export.columns if c != "desc"])
    got = {r.metric: r.n for r in export_job.csv_to_star(altered, tempfile.mkdtemp(prefix="csv-")).collect()}
    rows = export.count()
    star = export_job.export_to_star(export, tempfile.mkdtemp(prefix="star-")).collect()
    assert got == {"records": rows, "intact": rows} | {r.metric: r.n for r in star}
