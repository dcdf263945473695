"""Column expressions shared by the reports.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and are pushed through the optimizer like any
other expression.
"""

from orderlens.functions.numeric import round_half_away, rounded_ratio
from orderlens.functions.text import (
    id_list,
    is_delivered,
    is_id_list_text,
    missing_as_empty,
    missing_as_null,
    parse_distance,
    parse_duration,
    parse_pickup,
    strip_unit,
)
from orderlens.functions.timefields import (
    elapsed_minutes,
    iso_weekday,
    minute_field,
    seconds_between,
    week_block,
    weekday_label,
)

__all__ = [
    "elapsed_minutes",
    "id_list",
    "is_delivered",
    "is_id_list_text",
    "iso_weekday",
    "minute_field",
    "missing_as_empty",
    "missing_as_null",
    "parse_distance",
    "parse_duration",
    "parse_pickup",
    "round_half_away",
    "rounded_ratio",
    "seconds_between",
    "strip_unit",
    "week_block",
    "weekday_label",
]
