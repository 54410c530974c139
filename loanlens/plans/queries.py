"""Jobs over a folder of tables: reports, export to star, integrity, loads, model and streams.

Each function takes a session and the folder holding ``<table>.parquet`` files
and returns its result as a DataFrame. Only small results reach the driver
(check counts, category levels, coefficients, quantile cut points). Jobs that
write use a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import kpis, ledger, model, normalize, quality, staging
from loanlens.plans import export_job, load, report, train
from loanlens.schemas import STAR_TABLES
from loanlens.streaming import jobs as streams
from loanlens.session import new_work_dir
from loanlens.sources import read_loan_export, read_table, write_table


def _staged(spark: SparkSession, data_dir: str):
    return (staging.stg_loan(read_table(spark, data_dir, "dim_loan")),
            staging.stg_customer(read_table(spark, data_dir, "dim_customer")),
            staging.stg_payments(read_table(spark, data_dir, "fact_payments")))


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged borrowers: rows with an id; missing age and income 0, missing labels 'Unknown'."""
    return staging.stg_customer(read_table(spark, data_dir, "dim_customer"))


def stg_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged loans: an id and a positive amount; type defaults to 'Unknown'; status trimmed, upper-cased."""
    return staging.stg_loan(read_table(spark, data_dir, "dim_loan"))


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged installments: rows with an id; amounts and lateness zero-filled; DPD bucket added."""
    return staging.stg_payments(read_table(spark, data_dir, "fact_payments"))


def kpi_default_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of staged loans whose status is DEFAULTED."""
    return kpis.kpi_default_rate_overall(stg_loan(spark, data_dir))


def kpi_default_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults and default rate per origination month."""
    return kpis.kpi_default_rate_by_month(stg_loan(spark, data_dir))


def kpi_default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per region, income band and loan type."""
    loan, customer, _ = _staged(spark, data_dir)
    return kpis.kpi_default_rate_by_segment(loan, customer)


def kpi_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval-to-default funnel per segment, worst default rate first."""
    loan, customer, _ = _staged(spark, data_dir)
    return kpis.kpi_funnel(loan, customer)


def kpi_delinquency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installments and amount due per DPD bucket, with each bucket's share."""
    return kpis.kpi_delinquency_buckets(stg_payments(spark, data_dir))


def kpi_portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrears of ever-delinquent loans over all arrears."""
    return kpis.kpi_portfolio_at_risk(stg_payments(spark, data_dir))


def kpi_ead_lgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and loss given default per defaulted loan with installments."""
    loan, _, pay = _staged(spark, data_dir)
    return kpis.kpi_ead_lgd(loan, pay)


def kpi_recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minus the principal-weighted loss over defaulted loans."""
    loan, _, pay = _staged(spark, data_dir)
    return kpis.kpi_recovery_rate(kpis.kpi_ead_lgd(loan, pay))


def kpi_vintage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installments and defaulted installments per origination month and months on book."""
    loan, _, pay = _staged(spark, data_dir)
    return kpis.kpi_vintage_analysis(loan, pay)


def vintage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty vintage rows by vintage month and months on book."""
    loan, _, pay = _staged(spark, data_dir)
    return kpis.vintage_preview(kpis.kpi_vintage_analysis(loan, pay, ordered=False), n=20)


def kpi_cohort_6mo_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintages at six months on book, ranked worst default rate first."""
    loan, _, pay = _staged(spark, data_dir)
    return kpis.kpi_cohort_6mo_snapshot(kpis.kpi_vintage_analysis(loan, pay, ordered=False))


def kpi_top_risky_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers ranked by total exposure at default; ties share a rank."""
    loan, customer, pay = _staged(spark, data_dir)
    return kpis.kpi_top_risky_customers(kpis.kpi_ead_lgd(loan, pay), loan, customer)


def top_risky_customers_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten riskiest borrowers, keeping everyone tied at the cut."""
    loan, customer, pay = _staged(spark, data_dir)
    return kpis.top_risky_customers(kpis.kpi_ead_lgd(loan, pay), loan, customer, n=10)


def kpi_default_rate_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly default rate with the previous and next month's rate and the change."""
    return kpis.kpi_default_rate_mom_change(kpi_default_rate_by_month(spark, data_dir))


def kpi_default_rate_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling average of the monthly default rate."""
    return kpis.kpi_default_rate_rolling_avg(kpi_default_rate_by_month(spark, data_dir))


# Star schema built from the raw loan export (snapshot 2016-01-01).

def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_export")


def _clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.clean_loans(read_loan_export(_export(spark, data_dir)))


def read_loan_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's required columns as text, missing-value tokens as NULL."""
    return read_loan_export(_export(spark, data_dir))


def export_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed loans from the export rows that pass the checks, with installment and months paid."""
    return _clean_export(spark, data_dir).drop("_rate_text")


def export_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export rows that never reach the star, each with its first reason, to a quarantine table."""
    return export_job.quarantine_dropped_rows(_export(spark, data_dir), new_work_dir(spark, "export_dropped_rows"))


def export_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower dimension from each member's earliest export loan."""
    return normalize.build_dim_customer(_clean_export(spark, data_dir))


def export_dim_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan dimension from every cleaned export loan."""
    return normalize.build_dim_loan(_clean_export(spark, data_dir))


def export_monthly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly due dates of each cleaned export loan up to 2016-01-01."""
    return ledger.export_monthly_schedule(_clean_export(spark, data_dir), export_job.EXPORT_AS_OF)


def export_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installment ledger rebuilt from each export loan's status, term and last payment."""
    return ledger.reconstruct_ledger(_clean_export(spark, data_dir), export_job.EXPORT_AS_OF)


def export_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar from the first export issue date to 2016-01-01."""
    return normalize.export_calendar(_clean_export(spark, data_dir), export_job.EXPORT_AS_OF)


def export_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four star tables built from the export and report their row counts."""
    return export_job.export_to_star(_export(spark, data_dir), new_work_dir(spark, "export_to_star"))


def _export_star_staged(spark: SparkSession, data_dir: str):
    clean = _clean_export(spark, data_dir)
    loan = staging.stg_loan(normalize.build_dim_loan(clean))
    customer = staging.stg_customer(normalize.build_dim_customer(clean))
    pay = staging.stg_payments(ledger.reconstruct_ledger(clean, export_job.EXPORT_AS_OF, with_ids=False),
                               require_payment_id=False)
    return loan, customer, pay


def export_default_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly default rate of the star built from the export."""
    loan, _, _ = _export_star_staged(spark, data_dir)
    return kpis.kpi_default_rate_by_month(loan)


def export_default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per census region, income band and purpose of the export star."""
    loan, customer, _ = _export_star_staged(spark, data_dir)
    return kpis.kpi_default_rate_by_segment(loan, customer)


def export_vintage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage curves of the star built from the export."""
    loan, _, pay = _export_star_staged(spark, data_dir)
    return kpis.kpi_vintage_analysis(loan, pay)


def export_ead_lgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure and loss given default of charged-off export loans."""
    loan, _, pay = _export_star_staged(spark, data_dir)
    return kpis.kpi_ead_lgd(loan, pay)


# Simulated portfolio: fixed-interval schedules and behaviour draws (snapshot 2025-06-01).

SIMULATION_AS_OF = dt.date(2025, 6, 1)


def fixed_interval_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal installments every thirty days up to 2025-06-01, once per loan."""
    return ledger.fixed_interval_schedule(read_table(spark, data_dir, "dim_loan"), SIMULATION_AS_OF)


def simulate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of fixed-interval installments classified by each loan's behaviour draws.

    Writes the ledger and the loans with the status it implies, and reads the ledger back.
    """
    out, loans = new_work_dir(spark, "simulation"), read_table(spark, data_dir, "dim_loan")
    write_table(ledger.simulate_ledger(loans, read_table(spark, data_dir, "loan_behaviour"), SIMULATION_AS_OF),
                out, "fact_payments")
    payments = read_table(spark, out, "fact_payments")
    write_table(ledger.derive_loan_status(loans, payments), out, "dim_loan")
    return payments


def derive_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with their status derived from their installments."""
    return ledger.derive_loan_status(read_table(spark, data_dir, "dim_loan"),
                                     read_table(spark, data_dir, "fact_payments"))


def simulated_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with their status derived from the simulated ledger, written and read back."""
    loans = read_table(spark, data_dir, "dim_loan")
    sim = ledger.simulate_ledger(loans, read_table(spark, data_dir, "loan_behaviour"), SIMULATION_AS_OF,
                                 with_ids=False)
    out = new_work_dir(spark, "simulated_status")
    write_table(ledger.derive_loan_status(loans, sim), out, "dim_loan")
    return read_table(spark, out, "dim_loan")


def simulated_vintage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage curves of the simulated portfolio."""
    loans = read_table(spark, data_dir, "dim_loan")
    sim = ledger.simulate_ledger(loans, read_table(spark, data_dir, "loan_behaviour"), SIMULATION_AS_OF,
                                 with_ids=False)
    loan = staging.stg_loan(ledger.derive_loan_status(loans, sim))
    pay = staging.stg_payments(sim, require_payment_id=False)
    return kpis.kpi_vintage_analysis(loan, pay)


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based prior default risk per loan-borrower pair."""
    return ledger.rule_risk_score(read_table(spark, data_dir, "dim_loan"),
                                  read_table(spark, data_dir, "dim_customer"))


# Integrity of the star tables.

def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in STAR_TABLES}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated primary keys of the four star tables."""
    return quality.check_primary_keys(_star(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to borrowers, loans and calendar days that do not exist."""
    return quality.check_foreign_keys(_star(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star table and the number of defaulted loans."""
    return quality.table_counts(_star(spark, data_dir))


def type_conformance_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-table strings longer than their declared length."""
    return quality.type_conformance_rejects(_star(spark, data_dir))


def star_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL keys, repeated keys, orphans and over-long rows per star table."""
    return quality.star_audit_report(_star(spark, data_dir))


def income_band_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers whose stored income band disagrees with their income."""
    return quality.income_band_recheck(read_table(spark, data_dir, "dim_customer"))


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's star tables into freshly created, empty Parquet targets."""
    target = new_work_dir(spark, "load_star")
    load.create_star(spark, target)
    return load.load_star(_star(spark, data_dir), target)


def append_star_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the folder's star tables as one batch to freshly created targets."""
    target = new_work_dir(spark, "append_star_batch")
    load.create_star(spark, target)
    return load.append_star_batch(_star(spark, data_dir), target)


def rebuild_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star anew from the folder's sound rows; the others are set aside."""
    return load.rebuild_star(_star(spark, data_dir), new_work_dir(spark, "rebuild_star"))


def export_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star as headered CSV, read it back, and count rows that changed on the way."""
    return report.csv_roundtrip(_star(spark, data_dir), new_work_dir(spark, "star_csv"))


def kpi_report_over_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from the export, publish the 16 views over it, and sum up each of their columns."""
    star = new_work_dir(spark, "export_star")
    export_job.export_to_star(_export(spark, data_dir), star)
    kpi_report(spark, star)
    return report.control_totals(spark, [*report.STAGING_VIEWS, *report.KPI_VIEWS])


def monthly_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate, its trend and the six-month cohort per origination month, in SQL over the views."""
    kpi_report(spark, data_dir)
    return report.run_sql(spark, report.MONTHLY_RISK)


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 16 staging and KPI views over the folder's tables; list them."""
    names = report.register_views(spark, read_table(spark, data_dir, "dim_customer"),
                                  read_table(spark, data_dir, "dim_loan"),
                                  read_table(spark, data_dir, "fact_payments"))
    return report.view_listing(spark, names)


# Default-probability model.

def _loan_tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "dim_loan"), read_table(spark, data_dir, "dim_customer")


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan terms and borrower attributes with the 0/1 default label."""
    return model.model_features(*_loan_tables(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature vectors with one-hot income band and employment; the levels are stored."""
    encoded, encoding = model.encode_features(model.model_features(*_loan_tables(spark, data_dir)))
    encoding.save(spark, new_work_dir(spark, "encoding"))
    return encoded


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split that keeps the share of defaults in both parts."""
    encoded, _ = model.encode_features(model.model_features(*_loan_tables(spark, data_dir)))
    return model.stratified_split(encoded).select("loan_id", "defaulted", "is_test")


def _trained(spark: SparkSession, data_dir: str, name: str):
    return train.train_default_model(*_loan_tables(spark, data_dir), new_work_dir(spark, name))


def fit_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the logistic regression fitted on the training rows."""
    return _trained(spark, data_dir, "fit_default_model").model.coefficient_table(spark)


def default_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC-AUC of the default model."""
    return model.roc_auc(_trained(spark, data_dir, "default_model_auc").test_scored)


def default_model_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy, precision, recall and F1 at probability 0.5."""
    return model.confusion_metrics(_trained(spark, data_dir, "default_model_confusion_metrics").test_scored)


def default_model_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, store it with its levels and score every loan row."""
    return train.train_and_score(*_loan_tables(spark, data_dir), new_work_dir(spark, "default_model_train_score"))


def expected_loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected credit loss of active loans per segment, from newly trained default probabilities."""
    loan, customer, _ = _staged(spark, data_dir)
    return kpis.expected_loss_by_segment(loan, customer, default_model_train_score(spark, data_dir),
                                         kpi_recovery_rate(spark, data_dir))


def _stored_model(spark: SparkSession, data_dir: str, model_dir: str | None) -> model.DefaultModel:
    """The model stored in ``model_dir``; without one, a model newly trained on the folder's loans and stored."""
    if model_dir is None:
        model_dir = new_work_dir(spark, "default_model")
        train.train_default_model(*_loan_tables(spark, data_dir), model_dir).split.unpersist()
    return train.load_model(spark, model_dir)


def score_applications(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the applications with a stored model, or with one trained on the folder's loans."""
    stored, out = _stored_model(spark, data_dir, model_dir), new_work_dir(spark, "score_applications")
    write_table(train.score_applications(read_table(spark, data_dir, "loan_applications"), stored),
                out, "application_scores")
    return read_table(spark, out, "application_scores")


# Streams over the folder's tables: each table file is read as a file stream.

def _stream_source(data_dir: str, table: str) -> str:
    """A pattern for exactly the table's name: file streams take a single file only by pattern."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def _schema_of(spark: SparkSession, data_dir: str, table: str):
    return read_table(spark, data_dir, table).schema


def export_customers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower dimension maintained from export rows read as a stream."""
    return streams.export_customers_stream(spark, _stream_source(data_dir, "loan_export"),
                                           new_work_dir(spark, "export_customers_stream"),
                                           _schema_of(spark, data_dir, "loan_export"))


def payments_stream_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """DPD-bucket report kept current from an installment stream."""
    return streams.payments_stream_delinquency(spark, _stream_source(data_dir, "fact_payments"),
                                               new_work_dir(spark, "payments_stream_delinquency"))


def payments_stream_portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio at risk kept current from an installment stream."""
    return streams.payments_stream_portfolio_at_risk(spark, _stream_source(data_dir, "fact_payments"),
                                                     new_work_dir(spark, "payments_stream_portfolio_at_risk"))


def loans_stream_default_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly default-rate report kept current from a loan stream."""
    return streams.loans_stream_default_rate_by_month(spark, _stream_source(data_dir, "dim_loan"),
                                                      new_work_dir(spark, "loans_stream_default_rate_by_month"),
                                                      _schema_of(spark, data_dir, "dim_loan"))


def star_stream_vintage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage curves kept current from a loan stream and an installment stream."""
    return streams.star_stream_vintage_analysis(spark, _stream_source(data_dir, "dim_loan"),
                                                _stream_source(data_dir, "fact_payments"),
                                                new_work_dir(spark, "star_stream_vintage_analysis"),
                                                _schema_of(spark, data_dir, "dim_loan"))


def payments_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated ledger built from an installment stream."""
    ledger, _ = streams.payments_stream_dedup(spark, _stream_source(data_dir, "fact_payments"),
                                              new_work_dir(spark, "payments_stream_dedup"))
    return ledger


def score_applications_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the application stream with a stored model, or with one trained on the folder's loans."""
    return streams.score_applications_stream(spark, _stream_source(data_dir, "loan_applications"),
                                             new_work_dir(spark, "score_applications_stream"),
                                             _schema_of(spark, data_dir, "loan_applications"),
                                             _stored_model(spark, data_dir, model_dir))


def collections_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts due and collected per fiscal period of the calendar dimension."""
    return kpis.collections_by_fiscal_period(stg_payments(spark, data_dir), read_table(spark, data_dir, "dim_date"))


def loan_status_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose stored status disagrees with their installments."""
    return quality.loan_status_recheck(read_table(spark, data_dir, "dim_loan"),
                                       read_table(spark, data_dir, "fact_payments"))


def applications_segment_risk(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Mean predicted default probability of new applications per region and income band."""
    return train.application_segment_risk(read_table(spark, data_dir, "loan_applications"),
                                          _stored_model(spark, data_dir, model_dir))


def application_scores_backtest(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores of new applications against the outcomes observed a year later."""
    return train.backtest_scores(score_applications(spark, data_dir, model_dir),
                                 read_table(spark, data_dir, "application_outcomes"))
