"""Default-probability model: features, encoding, split, fit, evaluation and scoring.

The model is a binary logistic regression that minimises
``0.5 * |w|^2 + sum(log-loss)`` (penalty C = 1, free intercept, unscaled
features). It is fitted by iteratively reweighted least squares: each pass over the
training rows sums up the loss, its gradient and its curvature, and the driver solves
the small system that they make. That takes some ten passes.

Only small things reach the driver: category levels, the coefficients and scalar metrics.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators.joins import skew_safe_join
from loanlens.operators.ordering import expand_copies, prefix_before

NUMERIC_FEATURES = ("loan_amount", "interest_rate", "term_months", "age", "income")
CATEGORICAL_FEATURES = ("income_band", "employment_type")


def model_features(dim_loan: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Raw loan terms joined to raw borrower attributes, with the 0/1 default label.

    Both tables are used as stored (no staging). defaulted is 1 for exactly
    'DEFAULTED', 0 for other text and NULL for a NULL status.
    """
    loans = dim_loan.select("loan_id", "customer_id", "loan_amount", "interest_rate", "term_months", "loan_status")
    customers = dim_customer.select("customer_id", "age", "income", "income_band", "employment_type")
    joined = skew_safe_join(loans, customers, "customer_id")
    label = F.when(F.col("loan_status") == "DEFAULTED", 1).when(F.col("loan_status").isNotNull(), 0)
    return joined.select("loan_id", "loan_amount", "interest_rate", "term_months", "age", "income",
                         "income_band", "employment_type", label.cast("int").alias("defaulted"))


def usable_rows(features: DataFrame) -> DataFrame:
    """Rows with a label and loan terms; missing age and income become 0."""
    return features.where(F.col("defaulted").isNotNull() & F.col("loan_amount").isNotNull()
                          & F.col("interest_rate").isNotNull() & F.col("term_months").isNotNull()) \
        .withColumn("age", F.coalesce("age", F.lit(0))) \
        .withColumn("income", F.coalesce("income", F.lit(0)))


def category_levels(rows: DataFrame, columns=CATEGORICAL_FEATURES) -> dict[str, list[str]]:
    """All distinct non-NULL values of each column in code-point order, in one pass.

    Every level becomes a coefficient, so the levels have to fit the driver, as the
    model does.
    """
    pairs = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                              for c in columns])).alias("p")) \
        .where(F.col("p.value").isNotNull()).select("p.column", "p.value").distinct()
    out = {c: [] for c in columns}
    for row in pairs.collect():
        out[row["column"]].append(row["value"])
    return {c: sorted(values) for c, values in out.items()}


def _looked_up(column: str, values: dict[str, float | int], kind: str) -> F.Column:
    """What one constant map holds for the column's value; NULL without an entry."""
    return F.element_at(F.from_json(F.lit(json.dumps(values)), f"map<string,{kind}>"), F.col(column))


def _indicators(place: F.Column, size: int) -> F.Column:
    """An array of ``size`` zeros with a one at ``place``; all zeros for NULL."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(i == place, 1.0).otherwise(0.0))


@dataclass
class Encoding:
    """Category levels kept as indicators (the first level of each column is dropped)."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, rows: DataFrame) -> "Encoding":
        return cls({c: levels[1:] for c, levels in category_levels(rows).items()})

    def feature_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        for c in CATEGORICAL_FEATURES:
            names += [f"{c}_{level}" for level in self.levels[c]]
        return names

    def vector(self) -> F.Column:
        """The feature array: numeric values, then one 0/1 indicator per kept level."""
        parts = [F.array(*[F.col(c).cast("double") for c in NUMERIC_FEATURES])]
        for c in CATEGORICAL_FEATURES:
            if self.levels[c]:
                place = _looked_up(c, {level: i for i, level in enumerate(self.levels[c])}, "int")
                parts.append(_indicators(place, len(self.levels[c])))
        return F.concat(*parts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the levels as one JSON document."""
        spark.createDataFrame([(json.dumps(self.levels),)], "levels string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        return cls(json.loads(spark.read.text(path).first()[0]))


def encode_features(features: DataFrame, encoding: Encoding | None = None):
    """(encoded rows with loan_id, defaulted, features; the encoding used)."""
    rows = usable_rows(features)
    encoding = encoding or Encoding.fit(rows)
    encoded = rows.select("loan_id", F.col("defaulted").cast("int"), encoding.vector().alias("features"))
    return encoded, encoding


def stratified_split(encoded: DataFrame, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Add is_test: exactly ceil(c * test_share) rows of each label class are test rows.

    Rows are ordered inside each class by a seeded hash of their values, so the
    split depends only on the seed and the rows, never on partitioning or order.
    Identical rows are numbered once with their count and expanded again.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("the test share must lie between 0 and 1")
    share = Fraction(str(test_share))
    h = F.xxhash64(F.lit(seed), "loan_id", "defaulted", "features")
    distinct = encoded.withColumn("_h", h).groupBy("defaulted", "_h", "loan_id", "features") \
        .agg(F.count(F.lit(1)).alias("_mult"))
    quotas = encoded.groupBy("defaulted").agg(F.count(F.lit(1)).alias("_c")) \
        .select("defaulted", F.expr(
            f"(_c * {share.numerator} + {share.denominator - 1}) div {share.denominator}").alias("_quota"))
    ordered = prefix_before(distinct, ["_h", "loan_id", "features"], "_mult",
                            partition_cols=("defaulted",), out="_before")
    # One quota row per label class: a bounded broadcast.
    with_quota = ordered.join(F.broadcast(quotas), on="defaulted", how="inner")
    expanded = expand_copies(with_quota, "_mult", "_copy")
    return expanded.select("loan_id", "defaulted", "features",
                           ((F.col("_before") + F.col("_copy")) < F.col("_quota")).alias("is_test"))


@dataclass
class DefaultModel:
    """Fitted coefficients with the encoding needed to score new rows."""

    encoding: Encoding
    coefficients: list[float]
    intercept: float

    def linear_score(self) -> F.Column:
        z = F.lit(self.intercept)
        for name, w in zip(NUMERIC_FEATURES, self.coefficients):
            z = z + F.lit(w) * F.col(name).cast("double")
        i = len(NUMERIC_FEATURES)
        for c in CATEGORICAL_FEATURES:
            levels = self.encoding.levels[c]
            weights = dict(zip(levels, self.coefficients[i:i + len(levels)]))
            z = z + F.coalesce(_looked_up(c, weights, "double"), F.lit(0.0))
            i += len(levels)
        return z

    def probability(self) -> F.Column:
        """P(default) from raw columns; NULL when amount, rate or term is NULL."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_score()))

    def probability_of_features(self, features: str = "features") -> F.Column:
        """P(default) from an encoded feature array column."""
        features = F.col(features)
        z = F.lit(self.intercept)
        for i, w in enumerate(self.coefficients):
            z = z + F.lit(w) * features.getItem(i)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        names = self.encoding.feature_names() + ["intercept"]
        values = list(self.coefficients) + [self.intercept]
        schema = T.StructType([T.StructField("feature", T.StringType()),
                               T.StructField("coefficient", T.DoubleType())])
        return spark.createDataFrame(list(zip(names, [float(v) for v in values])), schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store coefficients and encoding levels together as one JSON document."""
        doc = json.dumps({"levels": self.encoding.levels, "coefficients": self.coefficients,
                          "intercept": self.intercept})
        spark.createDataFrame([(doc,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultModel":
        doc = json.loads(spark.read.text(path).first()[0])
        return cls(Encoding(doc["levels"]), doc["coefficients"], doc["intercept"])


def _loss_sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Log-loss of a task's rows, its gradient and its second derivatives, one after the other in one array."""
    total = np.zeros(1 + len(weights) + len(weights) ** 2)
    for batch in batches:
        features = batch.column("features").flatten().to_numpy(zero_copy_only=False)
        x = np.column_stack([features.reshape(batch.num_rows, len(weights) - 1), np.ones(batch.num_rows)])
        y = batch.column("defaulted").to_numpy(zero_copy_only=False)
        score = x @ weights
        chance = (1 + np.tanh(score / 2)) / 2
        total += np.concatenate([[np.logaddexp(0, score).sum() - y @ score], x.T @ (chance - y),
                                 ((x.T * (chance * (1 - chance))) @ x).ravel()])
    yield pa.RecordBatch.from_pydict({"sums": pa.array([total])})


def fit_default_model(train: DataFrame, encoding: Encoding, max_iter: int = 1000, tolerance: float = 1e-12) -> DefaultModel:
    """Fit the C = 1 logistic regression on training rows (loan_id, defaulted, features).

    Every iteration is one pass over the training rows, so they are cached. Where all
    rows have one label, the weights are 0 and the intercept is infinite.
    """
    rows = train.select("features", F.col("defaulted").cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    n, defaults, size = rows.agg(F.count(F.lit(1)), F.sum("defaulted"), F.max(F.size("features"))).first()
    if n == 0:
        raise ValueError("no training rows")
    weights, step, last = np.zeros(size + 1), None, np.inf
    if defaults in (0, n):
        rows.unpersist()
        return DefaultModel(encoding, [0.0] * size, float("inf") if defaults else float("-inf"))
    free = np.append(np.ones(size), 0.0)  # the intercept has no penalty
    for _ in range(max_iter):
        sums = rows.mapInArrow(partial(_loss_sums, weights=weights), "sums array<double>").select(F.posexplode("sums"))
        sums = np.array([r[1] for r in sorted(sums.groupBy("pos").agg(F.sum("col")).collect())])
        loss = sums[0] + free @ weights**2 / 2
        if step is not None and loss > last + 1e-9 * abs(last):  # too far: go half of the way back
            step = step / 2
            weights = weights - step
            continue
        last = loss
        gradient = sums[1:size + 2] + free * weights
        curvature = sums[size + 2:].reshape(size + 1, size + 1) + np.diag(free)
        scale = 1 / np.sqrt(np.diag(curvature))  # amounts and indicators differ by orders of magnitude
        step = -scale * np.linalg.solve(curvature * np.outer(scale, scale), scale * gradient)
        weights = weights + step
        if -gradient @ step <= tolerance * (1 + abs(loss)):
            break
    rows.unpersist()
    return DefaultModel(encoding, weights[:-1].tolist(), float(weights[-1]))


def roc_auc(scored: DataFrame, score: str = "probability", label: str = "defaulted") -> DataFrame:
    """Exact, tie-aware ROC-AUC: the share of (positive, negative) pairs the positive wins, ties half.

    Scores are reduced to one row per distinct score; the negatives below each
    score come from a distributed prefix sum. NULL when a class is absent.
    """
    per_score = scored.groupBy(score).agg(F.sum(F.col(label)).alias("_pos"),
                                          F.sum(1 - F.col(label)).alias("_neg"))
    ordered = prefix_before(per_score, [score], "_neg", out="_neg_below")
    wins = ordered.agg(
        F.sum((F.col("_pos").cast("decimal(38,0)") * (F.col("_neg_below") * 2 + F.col("_neg")))).alias("_twice_wins"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    pairs = F.col("_p").cast("double") * F.col("_n").cast("double")
    return wins.select(F.when(pairs > 0, F.col("_twice_wins").cast("double") / (pairs * 2)).alias("auc"),
                       F.coalesce(F.col("_p") + F.col("_n"), F.lit(0)).cast("long").alias("test_rows"),
                       F.coalesce(F.col("_p"), F.lit(0)).cast("long").alias("positives"))


def confusion_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "probability",
                      label: str = "defaulted") -> DataFrame:
    """Accuracy, precision, recall and F1 at a probability threshold (predicted when above it)."""
    pred = F.col(score) > F.lit(threshold)
    actual = F.col(label) == 1
    c = scored.agg(F.count_if(pred & actual).alias("tp"), F.count_if(pred & ~actual).alias("fp"),
                   F.count_if(~pred & ~actual).alias("tn"), F.count_if(~pred & actual).alias("fn"))

    def ratio(n, d):
        return F.when(d > 0, n.cast("double") / d.cast("double"))

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return c.select(F.lit(float(threshold)).alias("threshold"), tp.cast("long").alias("tp"),
                    fp.cast("long").alias("fp"), tn.cast("long").alias("tn"), fn.cast("long").alias("fn"),
                    ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"), precision.alias("precision"),
                    recall.alias("recall"),
                    F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).alias("f1"))


def score_loans(model: DefaultModel, encoded: DataFrame) -> DataFrame:
    """Positive-class probability for every encoded row (training and test rows alike)."""
    return encoded.select("loan_id", model.probability_of_features().alias("default_probability"))
