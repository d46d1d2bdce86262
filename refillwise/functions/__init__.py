"""Column builders: scaling, rounding, parsing and flags."""

from refillwise.functions.columns import (
    as_of_literal,
    coerce_number,
    flag,
    parse_event_time,
    round2_even,
    round2_exact,
    scaled,
    scaled_or_zero,
    shortest_number_text,
    strip_edges,
    whole_days_between,
)

__all__ = [
    "as_of_literal",
    "coerce_number",
    "flag",
    "parse_event_time",
    "round2_even",
    "round2_exact",
    "scaled",
    "scaled_or_zero",
    "shortest_number_text",
    "strip_edges",
    "whole_days_between",
]
