"""Column expressions shared by the operators; all run inside the JVM."""

from loanlens.functions.exact import cents, div_round_half_up, ratio4, ratio4_from_rates
from loanlens.functions.domain import (
    DEFAULT_SOURCE_STATUSES, LATE_SOURCE_STATUS_DAYS, dpd_bucket, income_band,
    state_region, trim_upper,
)
from loanlens.functions.dates import month_index, month_start, parse_month_year

__all__ = [
    "cents", "div_round_half_up", "ratio4", "ratio4_from_rates",
    "DEFAULT_SOURCE_STATUSES", "LATE_SOURCE_STATUS_DAYS", "dpd_bucket", "income_band",
    "state_region", "trim_upper", "month_index", "month_start", "parse_month_year",
]
