"""Column expressions and small helpers shared by all operators."""

from panelcast.functions.exprs import (
    bround_to,
    id_last_tokens,
    id_token,
    id_without_last_tokens,
    ratio,
    safe_corr,
    sample_kurtosis,
    sample_skew,
    week_end_label,
    week_start,
)

__all__ = [
    "bround_to",
    "id_last_tokens",
    "id_token",
    "id_without_last_tokens",
    "ratio",
    "safe_corr",
    "sample_kurtosis",
    "sample_skew",
    "week_end_label",
    "week_start",
]
