"""Column helpers shared by the analyses: exact money arithmetic, months, elapsed time."""

from tallyspark.functions.money import exact_mean, money, round_half_up, share_pct
from tallyspark.functions.time import as_of_literal, month_text, whole_days_between, whole_years_between

__all__ = [
    "as_of_literal",
    "exact_mean",
    "money",
    "month_text",
    "round_half_up",
    "share_pct",
    "whole_days_between",
    "whole_years_between",
]
