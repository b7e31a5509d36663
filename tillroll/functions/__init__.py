"""Column expressions: exact ratios and labels, calendar parts."""

from tillroll.functions.dates import in_year, in_years, month_name, month_start, utc_date
from tillroll.functions.exact import (
    exact_mean,
    growth_label,
    hundredths_of_percent,
    percent_label,
    percent_value,
    rounded_quotient,
)

__all__ = [
    "exact_mean",
    "growth_label",
    "hundredths_of_percent",
    "in_year",
    "in_years",
    "month_name",
    "month_start",
    "percent_label",
    "percent_value",
    "rounded_quotient",
    "utc_date",
]
