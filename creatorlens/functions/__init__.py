"""Column expressions shared by the jobs; all are native Spark expressions."""

from creatorlens.functions.columns import (CATEGORY_REPLACEMENTS, DEFAULT_INTEREST, canonical_interest,
                                           clean_handle, day_range, is_blank, is_finite, non_empty,
                                           round_half_even, safe_div, size_tier)

__all__ = ["CATEGORY_REPLACEMENTS", "DEFAULT_INTEREST", "canonical_interest", "clean_handle", "day_range",
           "is_blank", "is_finite", "non_empty", "round_half_even", "safe_div", "size_tier"]
