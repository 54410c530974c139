"""Train the default model, evaluate it on a held-out quarter and score loans and applications.

A training run stores, under one folder: the model (coefficients and the
category levels used to encode rows, together), the held-out evaluation and
the risk-score table ``dim_risk_score`` (loan_id, default_probability).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.exact import ratio4
from loanlens.operators import model as m
from loanlens.sources import write_table
from loanlens.sources.tables import read_table


@dataclass
class TrainedRun:
    model: m.DefaultModel
    split: DataFrame
    test_scored: DataFrame
    model_dir: str


def train_default_model(dim_loan: DataFrame, dim_customer: DataFrame, model_dir: str,
                        seed: int = 42) -> TrainedRun:
    """Fit on the stratified 75% and store the model with its encoding levels."""
    spark = dim_loan.sparkSession
    encoded, encoding = m.encode_features(m.model_features(dim_loan, dim_customer))
    split = m.stratified_split(encoded, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    model = m.fit_default_model(split.where(~F.col("is_test")), encoding)
    model.save(spark, f"{model_dir.rstrip('/')}/model")
    test_scored = split.where(F.col("is_test")).withColumn("probability", model.probability_of_features())
    return TrainedRun(model, split, test_scored, model_dir)


def train_and_score(dim_loan: DataFrame, dim_customer: DataFrame, model_dir: str, seed: int = 42) -> DataFrame:
    """Train, write the held-out AUC and the risk scores of every encoded loan row; return the scores."""
    spark = dim_loan.sparkSession
    run = train_default_model(dim_loan, dim_customer, model_dir, seed)
    write_table(m.roc_auc(run.test_scored), model_dir, "evaluation")
    scores = m.score_loans(run.model, run.split)
    write_table(scores, model_dir, "dim_risk_score")
    run.split.unpersist()
    return read_table(spark, model_dir, "dim_risk_score")


def score_applications(applications: DataFrame, model: m.DefaultModel) -> DataFrame:
    """One probability per distinct application id; NULL when amount, rate or term is missing.

    Exact resubmissions share an id and count once. Levels match exactly; an
    unseen, NULL or dropped-first level gives all-zero indicators.
    """
    apps = applications.dropDuplicates(["application_id"]) \
        .withColumn("age", F.coalesce("age", F.lit(0))) \
        .withColumn("income", F.coalesce("income", F.lit(0)))
    return apps.select("application_id", model.probability().alias("default_probability"))


def load_model(spark: SparkSession, model_dir: str) -> m.DefaultModel:
    return m.DefaultModel.load(spark, f"{model_dir.rstrip('/')}/model")


def application_segment_risk(applications: DataFrame, model: m.DefaultModel) -> DataFrame:
    """Applications, scored applications and mean predicted default probability per region and band.

    Applications are counted once per id. Segment labels are compared exactly;
    NULL labels form their own segment.
    """
    apps = applications.dropDuplicates(["application_id"])
    scored = apps.withColumn("age", F.coalesce("age", F.lit(0))) \
        .withColumn("income", F.coalesce("income", F.lit(0))) \
        .select("region", "income_band", model.probability().alias("p"))
    return scored.groupBy("region", "income_band").agg(
        F.count(F.lit(1)).cast("long").alias("applications"),
        F.count("p").cast("long").alias("scored"),
        F.avg("p").alias("avg_default_probability"))


def backtest_scores(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Predicted against observed defaults of applications, in one row, with the exact AUC.

    ``scores`` has one row per application id. Applications without a score or a known
    outcome take no part; repeated outcome rows count once. The scores are read
    several times: pass a stored table.
    """
    status = F.upper(F.trim("loan_status"))
    known = outcomes.where(F.col("loan_status").isNotNull()).distinct() \
        .select("application_id", (status == "DEFAULTED").cast("int").alias("defaulted"))
    seen = scores.where(F.col("default_probability").isNotNull()).join(known, "application_id") \
        .select(F.col("default_probability").alias("probability"), "defaulted")
    applications, defaults = F.count(F.lit(1)), F.count_if(F.col("defaulted") == 1)
    return seen.agg(applications.alias("applications"), defaults.alias("defaults"),
                    ratio4(defaults, applications).alias("default_rate"),
                    F.avg("probability").alias("mean_probability")) \
        .withColumn("auc", m.roc_auc(seen).select("auc").scalar())
