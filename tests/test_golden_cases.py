"""Hand-worked cases: staging and KPI edge semantics, and a raw export turned into a star."""

import datetime as dt
from decimal import Decimal

import pytest

from loanlens.operators import kpis, ledger, normalize, staging
from loanlens.plans import export_job
from loanlens.schemas import DIM_CUSTOMER, DIM_LOAN, FACT_PAYMENTS
from loanlens.sources.export import MissingColumnsError, read_loan_export

D = dt.date
M = Decimal


@pytest.fixture(scope="module")
def star(spark):
    customers = spark.createDataFrame([
        (1, 30, M("40000.00"), "25k-50k", "Salaried", "North", D(2020, 1, 1)),
        (2, None, None, None, None, None, D(2020, 2, 1)),
        (3, 55, M("100000.00"), "100k+", "Retired", "North", D(2020, 3, 1)),
    ], DIM_CUSTOMER)
    loans = spark.createDataFrame([
        (10, 1, "Auto", M("1200.00"), M("10.00"), 12, D(2021, 1, 1), " defaulted "),
        (11, 2, None, M("600.00"), M("16.00"), 12, D(2021, 1, 15), "DEFAULTED"),
        (12, 3, "Home", M("2400.00"), M("7.00"), 12, D(2021, 1, 20), "ACTIVE"),
        (13, 3, "Home", M("1200.00"), M("7.00"), 12, D(2021, 3, 10), "ACTIVE"),
        (14, 1, "Auto", M("900.00"), M("12.00"), 12, D(2021, 4, 5), "DEFAULTED"),
        (15, 1, "Auto", M("0.00"), M("12.00"), 12, D(2021, 4, 6), "ACTIVE"),
    ], DIM_LOAN)
    payments = spark.createDataFrame([
        (1, 10, D(2021, 1, 31), D(2021, 1, 31), M("100.00"), M("100.00"), 0, "PAID"),
        (2, 10, D(2021, 7, 1), None, M("100.00"), M("0.00"), 90, "DEFAULTED"),
        (3, 10, D(2021, 7, 31), None, M("100.00"), None, 60, "defaulted"),
        (4, 11, D(2021, 7, 14), None, M("200.00"), M("0.00"), 59, "DEFAULTED"),
        (5, 12, D(2021, 7, 19), D(2021, 8, 17), M("200.00"), M("200.00"), 29, "LATE"),
        (6, 13, D(2021, 9, 6), D(2021, 9, 6), M("100.00"), M("40.00"), None, "PAID"),
        (7, 15, D(2021, 5, 6), D(2021, 5, 4), M("50.00"), M("40.00"), -2, "PAID"),
    ], FACT_PAYMENTS)
    return (staging.stg_loan(loans), staging.stg_customer(customers), staging.stg_payments(payments))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_overall_and_monthly(star):
    loan, _, _ = star
    assert rows(kpis.kpi_default_rate_overall(loan)) == [(0.6, 5, 3)]
    by_month = kpis.kpi_default_rate_by_month(loan)
    assert rows(by_month) == [(D(2021, 1, 1), 3, 2, 0.6667), (D(2021, 3, 1), 1, 0, 0.0), (D(2021, 4, 1), 1, 1, 1.0)]
    assert rows(kpis.kpi_default_rate_mom_change(by_month)) == [
        (D(2021, 1, 1), 0.6667, None, None, 0.0), (D(2021, 3, 1), 0.0, 0.6667, -0.6667, 1.0),
        (D(2021, 4, 1), 1.0, 0.0, 1.0, None)]
    # 0.33335 rounds up to 0.3334.
    assert rows(kpis.kpi_default_rate_rolling_avg(by_month)) == [
        (D(2021, 1, 1), 0.6667, 0.6667), (D(2021, 3, 1), 0.0, 0.3334), (D(2021, 4, 1), 1.0, 0.5556)]


def test_segments(star):
    loan, customer, _ = star
    got = sorted(rows(kpis.kpi_default_rate_by_segment(loan, customer)))
    assert got == sorted([("North", "25k-50k", "Auto", 2, 2, 1.0), ("Unknown", "Unknown", "Unknown", 1, 1, 1.0),
                          ("North", "100k+", "Home", 2, 0, 0.0)])
    funnel = rows(kpis.kpi_funnel(loan, customer))
    assert funnel[-1] == ("North", "100k+", "Home", 2, 0, 0.0)


def test_buckets_and_portfolio_at_risk(star):
    _, _, pay = star
    got = {r[0]: r[1:] for r in rows(kpis.kpi_delinquency_buckets(pay))}
    assert got == {"Current": (2, M("200.00"), 0.2857), "1-29 DPD": (1, M("200.00"), 0.1429),
                   "30-59 DPD": (1, M("200.00"), 0.1429), "60-89 DPD": (1, M("100.00"), 0.1429),
                   "90+ DPD": (2, M("150.00"), 0.2857)}
    assert rows(kpis.kpi_portfolio_at_risk(pay)) == [(0.8723, M("410.00"), M("470.00"))]


def test_exposure_recovery_and_ranks(star):
    loan, customer, pay = star
    ead = kpis.kpi_ead_lgd(loan, pay)
    assert sorted(rows(ead)) == [(10, M("1200.00"), M("200.00"), 0.1667), (11, M("600.00"), M("200.00"), 0.3333)]
    assert rows(kpis.kpi_recovery_rate(ead)) == [(0.7778,)]
    ranked = sorted(rows(kpis.kpi_top_risky_customers(ead, loan, customer)))
    assert ranked == [(1, "North", "25k-50k", M("200.00"), 1), (2, "Unknown", "Unknown", M("200.00"), 1)]
    assert sorted(rows(kpis.top_risky_customers(ead, loan, customer, n=1))) == ranked


def test_vintage_and_cohort(star):
    loan, _, pay = star
    vintage = kpis.kpi_vintage_analysis(loan, pay)
    assert rows(vintage) == [(D(2021, 1, 1), 0, 1, 0, 0.0), (D(2021, 1, 1), 6, 4, 3, 0.75),
                             (D(2021, 3, 1), 6, 1, 0, 0.0)]
    assert sorted(rows(kpis.kpi_cohort_6mo_snapshot(vintage))) == [
        (D(2021, 1, 1), 4, 3, 0.75, 1), (D(2021, 3, 1), 1, 0, 0.0, 2)]
    assert rows(kpis.vintage_preview(vintage, n=2)) == rows(vintage)[:2]


def test_empty_inputs(spark):
    empty_loans = staging.stg_loan(spark.createDataFrame([], DIM_LOAN))
    assert rows(kpis.kpi_default_rate_overall(empty_loans)) == [(None, 0, None)]
    empty_pay = staging.stg_payments(spark.createDataFrame([], FACT_PAYMENTS))
    assert rows(kpis.kpi_portfolio_at_risk(empty_pay)) == [(None, None, None)]
    assert rows(kpis.kpi_recovery_rate(kpis.kpi_ead_lgd(empty_loans, empty_pay))) == [(None,)]


# A made-up export in the platform's text formats.
EXPORT_COLUMNS = ["id", "member_id", "loan_amnt", "term", "int_rate", "installment", "issue_d", "loan_status",
                  "purpose", "annual_inc", "emp_length", "addr_state", "last_pymnt_d"]
EXPORT_ROWS = [
    ("1", "100", "3600", " 36 months", "10.65%", "120.00", "Dec-11", "Fully Paid", "car", "24999.99", "10+ years", "CA", "Mar-12"),
    ("2", "", "6000", " 60 months", "15%", "", "Dec-11", "Charged Off", "", "", "n/a", "PR", "Feb-12"),
    ("3", "100", "3600", " 36 months", "7.5%", "110.00", "Jun-11", "Late (31-120 days)", "other", "25000", "1 year", "NY", "Aug-11"),
    ("4", "104", "3600", " 36 months", "9%", "115.00", "Jan-10", "Charged Off", "car", "100000", "2 years", "TX", ""),
    ("5", "105", "3600", " 36 months", "9%", "115.00", "Dec-2011", "Current", "car", "50000", "2 years", "TX", "Jan-12"),
    ("6", "abc", "3600", " 36 months", "9%", "115.00", "Dec-11", "Current", "car", "50000", "2 years", "TX", "Jan-12"),
]


@pytest.fixture(scope="module")
def export(spark):
    return spark.createDataFrame(EXPORT_ROWS, EXPORT_COLUMNS)


def test_export_to_star_golden(spark, export):
    tables = export_job.star_from_export(export, dt.date(2016, 1, 1))
    loans = {r.loan_id: r for r in tables["dim_loan"].collect()}
    assert sorted(loans) == [1, 2, 3, 4]
    assert loans[2].loan_status == "DEFAULTED" and loans[2].customer_id == 2 and loans[1].loan_status == "ACTIVE"
    customers = {r.customer_id: r for r in tables["dim_customer"].collect()}
    assert sorted(customers) == [2, 100, 104]
    assert (customers[100].income_band, customers[100].region, customers[100].signup_date) == \
        ("25k-50k", "Northeast", D(2011, 6, 1))
    assert (customers[2].income_band, customers[2].employment_type, customers[2].region) == \
        ("Unknown", "Unknown", "Unknown")
    pay = tables["fact_payments"].collect()
    assert len(pay) == 92 and sorted(r.payment_id for r in pay) == list(range(1, 93))
    by_loan = {}
    for r in pay:
        by_loan.setdefault(r.loan_id, []).append(r)
    assert [r.status for r in by_loan[1]] == ["PAID"] * 4
    l2 = sorted(by_loan[2], key=lambda r: r.due_date)
    assert [r.status for r in l2].count("PAID") == 3 and [r.status for r in l2].count("DEFAULTED") == 46
    assert l2[-1].days_late == 0 and l2[0].amount_due == M("100.00")
    l3 = sorted(by_loan[3], key=lambda r: r.due_date)
    assert [r.status for r in l3] == ["PAID", "PAID", "LATE"] and l3[-1].days_late == 60
    assert [r.status for r in by_loan[4]] == ["PAID"] * 36
    assert tables["dim_date"].count() == 2192
    staged_loans = staging.stg_loan(tables["dim_loan"])
    staged_pay = staging.stg_payments(tables["fact_payments"])
    ead = {r.loan_id: r for r in kpis.kpi_ead_lgd(staged_loans, staged_pay).collect()}
    assert ead[2].ead == M("4600.00") and ead[2].lgd_ratio == 0.7667 and ead[4].ead == M("0.00")


def test_dropped_rows_and_reasons(export):
    dropped = {r.id: r.reason for r in normalize.dropped_rows(read_loan_export(export)).collect()}
    assert dropped == {"5": "bad_issue_date", "6": "bad_member"}


def test_missing_columns_are_all_named(spark):
    partial = spark.createDataFrame([("1", "2")], ["id", "member_id"])
    with pytest.raises(MissingColumnsError) as err:
        read_loan_export(partial)
    for col in EXPORT_COLUMNS[2:]:
        assert col in str(err.value)


def test_schedule_bounds(spark, export):
    clean = normalize.clean_loans(read_loan_export(export))
    sched = ledger.export_monthly_schedule(clean, dt.date(2016, 1, 1)).collect()
    assert max(r.due_date for r in sched) <= D(2016, 1, 1)
    assert all(1 <= r.m for r in sched)


def test_top_n_keeps_a_large_tie_at_the_cut(spark):
    # Made-up portfolio: five borrowers with distinct large exposures, then thirty tied at 100.00.
    n_big, n_tied = 5, 30
    customers = spark.createDataFrame(
        [(c, 40, M("1.00"), "<25k", "Salaried", "North", D(2020, 1, 1)) for c in range(n_big + n_tied)], DIM_CUSTOMER)
    loans = spark.createDataFrame(
        [(100 + c, c, "Auto", M("5000.00"), M("9.00"), 12, D(2021, 1, 1), "DEFAULTED") for c in range(n_big + n_tied)],
        DIM_LOAN)
    due = [M(str(1000 - c)) if c < n_big else M("100.00") for c in range(n_big + n_tied)]
    payments = spark.createDataFrame(
        [(c, 100 + c, D(2021, 2, 1), None, due[c], M("0.00"), 30, "DEFAULTED") for c in range(n_big + n_tied)],
        FACT_PAYMENTS)
    loan, customer, pay = staging.stg_loan(loans), staging.stg_customer(customers), staging.stg_payments(payments)
    ead = kpis.kpi_ead_lgd(loan, pay)
    top = rows(kpis.top_risky_customers(ead, loan, customer, n=10))
    assert len(top) == n_big + n_tied
    assert [r[4] for r in top[:n_big]] == [1, 2, 3, 4, 5] and {r[4] for r in top[n_big:]} == {6}
    full = {r[0]: r[4] for r in rows(kpis.kpi_top_risky_customers(ead, loan, customer))}
    assert all(full[r[0]] == r[4] for r in top)
