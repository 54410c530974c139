"""Control totals of published views and expected credit loss, on small rows made up for the tests."""

from decimal import Decimal as M

import pytest

from loanlens.operators import kpis
from loanlens.plans import queries, report


def test_control_totals_of_any_view(spark):
    rows = [(1 << 60, M("0.10"), 0.5, "a", None), (1, None, None, None, None), (1 << 60, M("0.20"), 0.1234, "b", None)]
    spark.createDataFrame(rows, "id long, money decimal(12,2), `a rate` double, text string, nothing int") \
        .createOrReplaceTempView("totals_some")
    spark.createDataFrame([], "id long, day date").createOrReplaceTempView("totals_none")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in report.control_totals(spark, ["totals_some", "totals_none"]).collect()}
    assert got == {("totals_some", "id"): (3, 3, float((1 << 61) + 1)), ("totals_some", "money"): (3, 2, 0.3),
                   ("totals_some", "a rate"): (3, 2, 0.6234), ("totals_some", "text"): (3, 2, None),
                   ("totals_some", "nothing"): (3, 0, None), ("totals_none", "id"): (0, 0, None),
                   ("totals_none", "day"): (0, 0, None)}


def test_views_over_the_export_agree_with_its_reports(spark, data_root):
    folder = f"{data_root}/odd"
    totals = {(r.view_name, r.column_name): r for r in queries.kpi_report_over_export(spark, folder).collect()}
    assert len({view for view, _ in totals}) == 16
    for view, job in {"kpi_default_rate_by_month": queries.export_default_rate_by_month,
                      "kpi_vintage_analysis": queries.export_vintage_analysis,
                      "kpi_ead_lgd": queries.export_ead_lgd}.items():
        rows = job(spark, folder)
        table = rows.collect()
        for column, kind in rows.dtypes:
            values = [r[column] for r in table if r[column] is not None]
            assert totals[view, column][2:4] == (len(table), len(values))
            if values and kind not in ("string", "date"):
                assert totals[view, column].total == pytest.approx(float(sum(values)))


def test_expected_loss_counts_repeats_once(spark):
    loans = [(1, 7, "Auto", M("100.00"), "ACTIVE"), (1, 7, "Auto", M("100.00"), "ACTIVE"), (2, 7, "Auto", M("50.00"), "ACTIVE"),
             (3, 8, "Home", M("10.00"), "ACTIVE"), (4, 8, "Home", M("10.00"), "DEFAULTED"), (5, 8, "Home", M("10.00"), "ACTIVE")]
    loans = spark.createDataFrame(loans, "loan_id long, customer_id long, loan_type string, loan_amount decimal(14,2), loan_status string")
    owners = spark.createDataFrame([(7, "N", "low"), (7, "N", "low"), (8, "N ", "low")],
                                   "customer_id long, region string, income_band string")
    scores = spark.createDataFrame([(1, 0.5), (1, 0.5), (2, 0.1), (3, 0.2), (4, 0.9)], "loan_id long, default_probability double")
    for recovery, rate in ((0.75, 0.25), (None, None)):
        recovered = spark.createDataFrame([(recovery,)], "recovery_rate double")
        got = {tuple(r)[:5]: r[5] for r in kpis.expected_loss_by_segment(loans, owners, scores, recovered).collect()}
        assert set(got) == {("N", "low", "Auto", 2, M("150.00")), ("N ", "low", "Home", 1, M("10.00"))}
        assert list(got.values()) == ([None] * 2 if rate is None else pytest.approx(
            [{"N": 55, "N ": 2}[key[0]] * rate for key in got]))
