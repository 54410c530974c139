"""Default model: features against SQL, split quotas, fit against a NumPy solution, exact AUC."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import model as m
from loanlens.operators import sql_text
from loanlens.plans import queries, train
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_features_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(queries.model_features(spark, data_dir), data_dir, sql_text("model_features"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encoded_features_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(queries.encode_features(spark, data_dir), data_dir, sql_text("encode_features"))


def test_encoding_levels_and_vector(spark):
    rows = spark.createDataFrame(
        [(1, 100.0, 5.0, 12, None, None, "b", "Salaried", 1),
         (2, 200.0, 6.0, 24, 30, 1000.0, "a", None, 0),
         (3, 300.0, 7.0, 36, 40, 2000.0, "c", "Retired", 0),
         (4, None, 7.0, 36, 40, 2000.0, "d", "Retired", 0),
         (5, 300.0, 7.0, 36, 40, 2000.0, "c", "Retired", None)],
        "loan_id long, loan_amount double, interest_rate double, term_months int, age int, income double, "
        "income_band string, employment_type string, defaulted int")
    encoded, enc = m.encode_features(rows)
    # Level 'a' and 'Retired' are first in code-point order and are dropped; rows 4 and 5 are unusable.
    assert enc.levels == {"income_band": ["b", "c"], "employment_type": ["Salaried"]}
    got = {r.loan_id: r.features for r in encoded.collect()}
    assert got == {1: [100.0, 5.0, 12.0, 0.0, 0.0, 1.0, 0.0, 1.0],
                   2: [200.0, 6.0, 24.0, 30.0, 1000.0, 0.0, 0.0, 0.0],
                   3: [300.0, 7.0, 36.0, 40.0, 2000.0, 0.0, 1.0, 0.0]}


def test_split_quotas_are_exact_and_independent_of_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    encoded = queries.encode_features(spark, data_dir)
    a = m.stratified_split(encoded).select("loan_id", "defaulted", "is_test")
    b = m.stratified_split(encoded.repartition(7).sortWithinPartitions(F.rand(3))) \
        .select("loan_id", "defaulted", "is_test")
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    for label in (0, 1):
        c = sum(1 for r in rows_a if r[1] == label)
        assert sum(1 for r in rows_a if r[1] == label and r[2]) == math.ceil(c / 4)


def test_split_with_repeated_rows(spark):
    # Made-up encoded rows: one row repeated many times, the rest distinct.
    data = [(1, 0, [1.0])] * 50 + [(i, i % 2, [float(i)]) for i in range(2, 40)]
    df = spark.createDataFrame(data, "loan_id long, defaulted int, features array<double>")
    out = m.stratified_split(df).collect()
    assert len(out) == len(data)
    for label in (0, 1):
        c = sum(1 for r in data if r[1] == label)
        assert sum(1 for r in out if r.defaulted == label and r.is_test) == math.ceil(c / 4)


def _numpy_fit(x, y, iters=100):
    """Newton's method on 0.5 |w|^2 + sum log-loss with an unpenalised intercept."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    pen = np.ones(xb.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (p - y) + pen * beta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta[:-1], beta[-1]


def test_fit_matches_numpy_solution(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        x1, x2 = rnd.gauss(0, 1), rnd.gauss(2, 3)
        p = 1 / (1 + math.exp(-(0.8 * x1 - 0.3 * x2 + 0.2)))
        rows.append((i, 1 if rnd.random() < p else 0, [x1, x2, 1.0 if i % 3 == 0 else 0.0]))
    df = spark.createDataFrame(rows, "loan_id long, defaulted int, features array<double>")
    fitted = m.fit_default_model(df, m.Encoding({"income_band": [], "employment_type": []}))
    x = np.array([r[2] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    w, b = _numpy_fit(x, y)
    assert np.allclose(fitted.coefficients, w, atol=1e-4)
    assert abs(fitted.intercept - b) < 1e-4


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_is_exact_with_ties(spark):
    rnd = random.Random(3)
    pairs = [(round(rnd.random(), 1), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "probability double, defaulted int")
    row = m.roc_auc(df).first()
    assert row.test_rows == 300 and row.positives == sum(y for _, y in pairs)
    assert abs(row.auc - _brute_auc(pairs)) < 1e-12


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "probability double, defaulted int")
    assert m.roc_auc(df).first().auc is None


def test_confusion_metrics_brute_force(spark):
    rnd = random.Random(5)
    pairs = [(rnd.random(), rnd.randint(0, 1)) for _ in range(200)] + [(0.5, 1), (0.5, 0)]
    row = m.confusion_metrics(spark.createDataFrame(pairs, "probability double, defaulted int")).first()
    tp = sum(1 for s, y in pairs if s > 0.5 and y == 1)
    fp = sum(1 for s, y in pairs if s > 0.5 and y == 0)
    tn = sum(1 for s, y in pairs if s <= 0.5 and y == 0)
    fn = sum(1 for s, y in pairs if s <= 0.5 and y == 1)
    assert (row.tp, row.fp, row.tn, row.fn) == (tp, fp, tn, fn)
    assert abs(row.precision - tp / (tp + fp)) < 1e-12 and abs(row.recall - tp / (tp + fn)) < 1e-12


def test_train_score_and_applications(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    auc = queries.default_model_auc(spark, data_dir).first()
    assert auc.auc > 0.5
    scores = queries.default_model_train_score(spark, data_dir)
    assert scores.count() == queries.encode_features(spark, data_dir).count()
    assert scores.where((F.col("default_probability") <= 0) | (F.col("default_probability") >= 1)).count() == 0
    apps = queries.score_applications(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir}/loan_applications.parquet")
    assert apps.count() == raw.select("application_id").distinct().count()
    missing = raw.where(F.col("loan_amount").isNull() | F.col("interest_rate").isNull()
                        | F.col("term_months").isNull()).select("application_id").distinct()
    assert apps.join(missing, "application_id").where(F.col("default_probability").isNotNull()).count() == 0


def test_application_segments_agree_with_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    model_dir = __import__("tempfile").mkdtemp(prefix="model-")
    loans = spark.read.parquet(f"{data_dir}/dim_loan.parquet")
    customers = spark.read.parquet(f"{data_dir}/dim_customer.parquet")
    train.train_default_model(loans, customers, model_dir)
    stored = train.load_model(spark, model_dir)
    apps = spark.read.parquet(f"{data_dir}/loan_applications.parquet")
    segments = train.application_segment_risk(apps, stored).collect()
    scores = [r.default_probability for r in train.score_applications(apps, stored).collect()]
    assert sum(r.applications for r in segments) == len(scores)
    assert sum(r.scored for r in segments) == sum(1 for p in scores if p is not None)
    total = sum(r.avg_default_probability * r.scored for r in segments if r.scored)
    assert abs(total - sum(p for p in scores if p is not None)) < 1e-9


def test_split_share_is_even_across_terms(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    encoded = queries.encode_features(spark, data_dir)
    split = m.stratified_split(encoded)
    by_term = split.groupBy(F.col("features")[2].alias("term")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("is_test").cast("double")).alias("share")).collect()
    for r in by_term:
        if r.n >= 200:
            assert 0.18 <= r.share <= 0.32, (r.term, r.n, r.share)


def test_backtest_counts_known_outcomes_once(spark):
    scores = spark.createDataFrame([(1, 0.9), (2, 0.4), (3, 0.4), (4, 0.1), (5, None), (6, 0.7)],
                                   "application_id long, default_probability double")
    # Made-up outcomes: padded and repeated statuses, a no-break space, an unscored and an unknown application.
    outcomes = spark.createDataFrame(
        [(1, " defaulted "), (1, " defaulted "), (2, "DEFAULTED"), (3, "ACTIVE"), (4, "DEFAULTED\u00a0"),
         (5, "DEFAULTED"), (6, None), (9, "ACTIVE")], "application_id long, loan_status string")
    row = train.backtest_scores(scores, outcomes).first()
    assert tuple(row)[:3] == (4, 2, 0.5)
    assert row.mean_probability == pytest.approx(0.45)
    assert row.auc == 3.5 / 4
    assert tuple(train.backtest_scores(scores, outcomes.limit(0)).first()) == (0, 0, None, None, None)
