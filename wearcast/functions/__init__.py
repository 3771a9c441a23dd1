"""Column expressions shared by the operators."""

from wearcast.functions.columns import (
    nan_to_null,
    null_safe_join,
    round_half_even,
    safe_div,
    shortest_text,
)

__all__ = ["nan_to_null", "null_safe_join", "round_half_even", "safe_div", "shortest_text"]
