"""Reports over installments against the same work in plain Python, on the sample and the odd tables."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from loanlens.plans import queries


def share(part, whole):
    return float((Decimal(part) / Decimal(whole)).quantize(Decimal("0.0001"), ROUND_HALF_UP)) if whole else None


def bucket(days):
    for low, high, name in [(0, 0, "Current"), (1, 29, "1-29 DPD"), (30, 59, "30-59 DPD"), (60, 89, "60-89 DPD")]:
        if low <= days <= high:
            return name
    return "90+ DPD"  # early payments too


def plain_status(text):
    return None if text is None else text.strip(" ").upper()


def month(day):
    return day.year * 12 + day.month


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def installments(data_dir):
    kept = []
    for row in pq.read_table(f"{data_dir}/fact_payments.parquet").to_pylist():
        if row["payment_id"] is not None:
            late = row["days_late"] or 0
            kept.append(row | {"amount_due": row["amount_due"] or Decimal(0), "amount_paid": row["amount_paid"] or Decimal(0),
                               "days_late": late, "status": plain_status(row["status"]), "dpd_bucket": bucket(late)})
    return kept


@pytest.fixture(scope="module")
def vintages(data_dir, installments):
    per_loan = defaultdict(Counter)
    for row in installments:
        per_loan[row["loan_id"]][month(row["due_date"]), row["status"] == "DEFAULTED"] += 1
    cells = defaultdict(lambda: [0, 0])
    for loan in pq.read_table(f"{data_dir}/dim_loan.parquet").to_pylist():
        if loan["loan_id"] is None or not loan["loan_amount"] or loan["loan_amount"] < 0:
            continue
        start = loan["origination_date"]
        for (due, defaulted), n in per_loan.get(loan["loan_id"], {}).items():
            cell = cells[start.replace(day=1), due - month(start)]
            cell[0] += n
            cell[1] += n * defaulted
    return [(*key, n, bad, share(bad, n)) for key, (n, bad) in sorted(cells.items())]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staged_installments(spark, data_dir, installments):
    staged = queries.stg_payments(spark, data_dir)
    assert Counter(rows(staged)) == Counter(tuple(row[c] for c in staged.columns) for row in installments)


def test_delinquency_buckets(spark, data_dir, installments):
    count, due = Counter(), Counter()
    for row in installments:
        count[row["dpd_bucket"]] += 1
        due[row["dpd_bucket"]] += row["amount_due"]
    got = rows(queries.kpi_delinquency_buckets(spark, data_dir))
    assert sorted(got) == sorted((b, n, due[b], share(n, len(installments))) for b, n in count.items())


def test_vintages(spark, data_dir, vintages):
    assert rows(queries.kpi_vintage_analysis(spark, data_dir)) == vintages
    assert rows(queries.vintage_preview(spark, data_dir)) == vintages[:20]
    cohort = [(v, n, bad, rate) for v, age, n, bad, rate in vintages if age == 6]
    ranked = [(*row, 1 + sum(other[3] > row[3] for other in cohort)) for row in cohort]
    assert sorted(rows(queries.kpi_cohort_6mo_snapshot(spark, data_dir))) == ranked


def test_collections_by_fiscal_period(spark, data_dir, installments):
    period = {d["date_key"]: d["fiscal_period"] for d in pq.read_table(f"{data_dir}/dim_date.parquet").to_pylist()}
    sums = defaultdict(lambda: [0, Decimal(0), Decimal(0), 0])
    for row in installments:
        total = sums[period.get(row["due_date"])]
        for i, value in enumerate((1, row["amount_due"], row["amount_paid"], int(row["status"] == "DEFAULTED"))):
            total[i] += value
    expected = [(p, n, due, paid, share(paid, due), bad) for p, (n, due, paid, bad) in
                sorted(sums.items(), key=lambda item: item[0] or "")]
    assert rows(queries.collections_by_fiscal_period(spark, data_dir)) == expected
