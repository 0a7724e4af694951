"""Column expressions shared by the analyses."""

from basketlens.functions.columns import (
    WINDOW_END,
    WINDOW_START,
    decimal_literal,
    exceeds_share,
    income_group,
    is_private_label,
    month_of,
    ratio,
    round_half_up_ratio,
)

__all__ = [
    "WINDOW_END", "WINDOW_START", "decimal_literal", "exceeds_share", "income_group",
    "is_private_label", "month_of", "ratio", "round_half_up_ratio",
]
