"""Credit-domain classifications as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source loan statuses that count as a default.
DEFAULT_SOURCE_STATUSES = ("Charged Off", "Default")

# Source statuses of loans that are behind, with the days late assumed for the
# last paid installment.
LATE_SOURCE_STATUS_DAYS = {
    "In Grace Period": 5,
    "Late (16-30 days)": 20,
    "Late (31-120 days)": 60,
}

# US states and DC by census region.
STATE_REGIONS = {
    "Northeast": ("CT", "ME", "MA", "NH", "RI", "VT", "NJ", "NY", "PA"),
    "Midwest": ("IL", "IN", "MI", "OH", "WI", "IA", "KS", "MN", "MO", "NE", "ND", "SD"),
    "South": ("DE", "FL", "GA", "MD", "NC", "SC", "VA", "DC", "WV", "AL", "KY", "MS",
              "TN", "AR", "LA", "OK", "TX"),
    "West": ("AZ", "CO", "ID", "MT", "NV", "NM", "UT", "WY", "AK", "CA", "HI", "OR", "WA"),
}

# Income bands: label and inclusive lower bound, in ascending order.
INCOME_BANDS = (("<25k", None), ("25k-50k", 25000), ("50k-75k", 50000),
                ("75k-100k", 75000), ("100k+", 100000))


def trim_upper(text: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only) and upper-case; NULL stays NULL."""
    return F.upper(F.trim(text))


def income_band(income: Column, unknown: str | None = "Unknown") -> Column:
    """Band of a yearly income; lower bounds are inclusive. NULL income gives ``unknown``."""
    expr = F.when(income.isNull(), F.lit(unknown))
    for (label, _), (_, upper) in zip(INCOME_BANDS, INCOME_BANDS[1:]):
        expr = expr.when(income < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(INCOME_BANDS[-1][0]))


def state_region(state: Column) -> Column:
    """Census region of an upper-case two-letter state code; anything else is Unknown."""
    pairs = []
    for region, states in STATE_REGIONS.items():
        for code in states:
            pairs += [F.lit(code), F.lit(region)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, state), F.lit("Unknown"))


def dpd_bucket(days_late_filled: Column) -> Column:
    """Days-past-due bucket of a lateness already filled with 0 for NULL.

    Negative values (paid early) fall through to the last bucket, as in the
    portfolio reports this library reproduces.
    """
    d = days_late_filled
    return (F.when(d == 0, "Current")
            .when(d.between(1, 29), "1-29 DPD")
            .when(d.between(30, 59), "30-59 DPD")
            .when(d.between(60, 89), "60-89 DPD")
            .otherwise("90+ DPD"))
