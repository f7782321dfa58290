"""Column expressions shared by the operators.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and are evaluated on the executors.
"""

from seasonscope.functions.keys import flag_code, key_part, series_key, split_series_key
from seasonscope.functions.numeric import (
    cap_value,
    cast_measure,
    decimal_units,
    div_round_half_away,
    exact_mean,
    is_decimal_text,
    is_unparseable_quantity,
    null_if_zero_ratio,
    parse_quantity_text,
    replace_non_positive,
    round_half_away,
    round_half_up,
    round_mean_half_up,
    safe_ratio,
    scale_exact,
    trim_space,
    whole_hundredths,
)
from seasonscope.functions.yearweek import (
    digits_to_int,
    is_from_year,
    is_not_week,
    is_six_digits,
    is_valid_week,
    week_number,
    week_part,
    year_lower_bound,
    year_number,
    year_part,
)

__all__ = [
    "cap_value",
    "cast_measure",
    "decimal_units",
    "digits_to_int",
    "div_round_half_away",
    "exact_mean",
    "flag_code",
    "is_decimal_text",
    "is_from_year",
    "is_not_week",
    "is_six_digits",
    "is_unparseable_quantity",
    "is_valid_week",
    "key_part",
    "null_if_zero_ratio",
    "parse_quantity_text",
    "replace_non_positive",
    "round_half_away",
    "round_half_up",
    "round_mean_half_up",
    "safe_ratio",
    "scale_exact",
    "series_key",
    "split_series_key",
    "trim_space",
    "week_number",
    "week_part",
    "whole_hundredths",
    "year_lower_bound",
    "year_number",
    "year_part",
]
