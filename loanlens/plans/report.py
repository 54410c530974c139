"""Publish the staging views and KPI views by name for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.operators import kpis, staging
from loanlens.operators.matching import match_rows
from loanlens.sources.tables import read_star_csv, write_csv

STAGING_VIEWS = ("stg_customer", "stg_loan", "stg_payments")
KPI_VIEWS = (
    "kpi_default_rate_overall", "kpi_default_rate_by_month", "kpi_default_rate_by_segment",
    "kpi_delinquency_buckets", "kpi_portfolio_at_risk", "kpi_ead_lgd", "kpi_recovery_rate",
    "kpi_vintage_analysis", "kpi_funnel", "kpi_top_risky_customers", "kpi_default_rate_mom_change",
    "kpi_default_rate_rolling_avg", "kpi_cohort_6mo_snapshot",
)


#: Monthly default rate with its trend and, where a vintage has come that far, its six-month cohort.
MONTHLY_RISK = """
SELECT r.origination_month, r.loans_originated, r.defaults, r.default_rate,
       m.mom_change, a.rolling_3mo_avg_default_rate,
       c.cohort_default_rate, CAST(c.worst_cohort_rank AS BIGINT) AS worst_cohort_rank
FROM kpi_default_rate_by_month r
LEFT JOIN kpi_default_rate_mom_change m ON m.origination_month <=> r.origination_month
LEFT JOIN kpi_default_rate_rolling_avg a ON a.origination_month <=> r.origination_month
LEFT JOIN kpi_cohort_6mo_snapshot c ON c.vintage_month <=> r.origination_month
ORDER BY r.origination_month
"""


def register_views(spark: SparkSession, dim_customer: DataFrame, dim_loan: DataFrame,
                   fact_payments: DataFrame) -> list[str]:
    """Register the 3 staging and 13 KPI views as temporary views; KPI views read the staging views.

    Views are lazy: each query over a view plans against the current tables.
    Returns the view names in publication order.
    """
    staging.stg_customer(dim_customer).createOrReplaceTempView("stg_customer")
    staging.stg_loan(dim_loan).createOrReplaceTempView("stg_loan")
    staging.stg_payments(fact_payments).createOrReplaceTempView("stg_payments")
    loan, customer, pay = spark.table("stg_loan"), spark.table("stg_customer"), spark.table("stg_payments")

    kpis.kpi_default_rate_overall(loan).createOrReplaceTempView("kpi_default_rate_overall")
    kpis.kpi_default_rate_by_month(loan).createOrReplaceTempView("kpi_default_rate_by_month")
    kpis.kpi_default_rate_by_segment(loan, customer).createOrReplaceTempView("kpi_default_rate_by_segment")
    kpis.kpi_delinquency_buckets(pay).createOrReplaceTempView("kpi_delinquency_buckets")
    kpis.kpi_portfolio_at_risk(pay).createOrReplaceTempView("kpi_portfolio_at_risk")
    kpis.kpi_ead_lgd(loan, pay).createOrReplaceTempView("kpi_ead_lgd")
    ead = spark.table("kpi_ead_lgd")
    kpis.kpi_recovery_rate(ead).createOrReplaceTempView("kpi_recovery_rate")
    kpis.kpi_vintage_analysis(loan, pay).createOrReplaceTempView("kpi_vintage_analysis")
    kpis.kpi_funnel(loan, customer).createOrReplaceTempView("kpi_funnel")
    kpis.kpi_top_risky_customers(ead, loan, customer).createOrReplaceTempView("kpi_top_risky_customers")
    by_month = spark.table("kpi_default_rate_by_month")
    kpis.kpi_default_rate_mom_change(by_month).createOrReplaceTempView("kpi_default_rate_mom_change")
    kpis.kpi_default_rate_rolling_avg(by_month).createOrReplaceTempView("kpi_default_rate_rolling_avg")
    kpis.kpi_cohort_6mo_snapshot(spark.table("kpi_vintage_analysis")) \
        .createOrReplaceTempView("kpi_cohort_6mo_snapshot")
    return list(STAGING_VIEWS + KPI_VIEWS)


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """A query over the tables and published views, as a lazy DataFrame."""
    return spark.sql(statement)


def view_listing(spark: SparkSession, names: list[str]) -> DataFrame:
    """The registered views that exist in the session catalog, one row each."""
    present = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    rows = [(n,) for n in names if n in present]
    return spark.createDataFrame(rows, T.StructType([T.StructField("view_name", T.StringType())]))


def control_totals(spark: SparkSession, names: list[str]) -> DataFrame:
    """Per published view and column: rows, values that aren't null, and the exact sum of a numeric column.

    What to count follows from each view's schema, and each view is read once. Sums are
    exact for values of up to four decimal places.
    """
    out = None
    for name in names:
        view, numeric = spark.table(name), (T.NumericType,)
        totals = view.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.count(F.col(f"`{f.name}`")).alias("n_values"),
            (F.sum(F.round(F.col(f"`{f.name}`"), 4).cast("decimal(28,4)")).cast("double")
             if isinstance(f.dataType, numeric) else F.lit(None).cast("double")).alias("total"))
            for f in view.schema]).alias("columns"))
        totals = totals.select(F.lit(name).alias("view_name"), "n_rows", F.inline("columns")).select(
            "view_name", "column_name", "n_rows", "n_values", "total")
        out = totals if out is None else out.unionByName(totals)
    return out


def csv_roundtrip(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each star table as CSV, read it back with declared types, and match the rows.

    Each source row is matched with one equal row at most, so repeats count; NULL and
    empty text differ.
    """
    for name, table in tables.items():
        write_csv(table, f"{folder}/{name}.csv")
    spark = next(iter(tables.values())).sparkSession
    back, rows = read_star_csv(spark, folder), []
    for name, table in tables.items():
        found = match_rows(table, back[name].select(table.columns))
        rows.append((name, found.left, found.right, found.left - found.equal, found.right - found.equal))
    return spark.createDataFrame(rows, "table_name string, rows_in long, rows_read long, lost long, added long")
