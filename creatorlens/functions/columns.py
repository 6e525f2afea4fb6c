"""Column expressions: size tiers, safe ratios, exact rounding, handles, categories."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the size tiers by follower count. A count below the first
# bound is nano; each later tier includes its bound; anything above the last
# bound is mega.
TIER_SCHEMES: dict[str, tuple[int, int, int, int]] = {
    "default": (1_000, 10_000, 100_000, 500_000),
    "wide": (10_000, 50_000, 500_000, 1_000_000),
}
TIER_NAMES = ("nano", "micro", "mid", "macro", "mega")

# Interest category names as shop members type them (upper-case English) and
# the canonical Korean names used in reports. Applied in this order, as
# case-sensitive substring replacements, so "SPORTS" becomes "스포츠S".
CATEGORY_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    ("BABY/KIDS", "베이비/키즈"),
    ("BEAUTY", "뷰티"),
    ("FASHION", "패션"),
    ("FOOD", "푸드"),
    ("HEALTHY", "헬시"),
    ("HOME/LIVING", "홈/리빙"),
    ("SERVICE", "서비스"),
    ("SPORT", "스포츠"),
    ("TEST 카테고리.. TEST", "뷰티"),
)
# Interest used when a member left the field blank ("beauty").
DEFAULT_INTEREST = "뷰티"

# The marker of a profile URL typed in place of a handle.
PROFILE_URL_MARKER = "instagram.com/"


def size_tier(followers: Column | str, scheme: str = "default") -> Column:
    """Size tier of an account from its follower count; NULL when the count is unknown."""
    c = F.col(followers) if isinstance(followers, str) else followers
    nano, micro, mid, macro = TIER_SCHEMES[scheme]
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c < nano, "nano").when(c <= micro, "micro").when(c <= mid, "mid")
            .when(c <= macro, "macro").otherwise("mega"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_finite(c: Column) -> Column:
    """True for a non-NULL, non-NaN, finite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even, judged on its exact binary value.

    ``y = x * 10**digits`` is rounded by the FPU; a tie is only possible when
    ``y`` lands exactly on ``k + 0.5``. In that case the exact rounding error of
    the product (computed without loss by splitting ``x`` into two halves)
    tells whether the exact value lies above, below or on the tie.
    """
    scale = float(10 ** digits)
    x = c.cast("double")
    y = x * F.lit(scale)
    split = x * F.lit(134217729.0)  # 2**27 + 1 splits a double into two 26-bit halves
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(scale) - y) + lo * F.lit(scale)
    fl = F.floor(y).cast("double")
    tie = (y - fl) == F.lit(0.5)
    rounded = (F.when(~tie, F.rint(y))
               .when(err > 0, fl + F.lit(1.0))
               .when(err < 0, fl)
               .otherwise(F.rint(y)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(scale))


def non_empty(c: Column) -> Column:
    """True when the text is neither NULL nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the text is NULL, empty or only (Unicode) white space."""
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def clean_handle(add1: Column) -> Column:
    """Bare handle from what a member typed.

    A profile URL gives the text after the first ``instagram.com/`` up to the
    next ``/``; anything else (or an empty URL tail) is the value without
    surrounding white space. Case, ``@`` and ``?query`` suffixes are kept.
    """
    pos = F.instr(add1, PROFILE_URL_MARKER)
    after = F.substring(add1, pos + F.lit(len(PROFILE_URL_MARKER)), F.length(add1) + F.lit(1))
    tail = F.substring_index(after, "/", 1)
    from_url = F.when(pos > 0, F.nullif(tail, F.lit("")))
    return F.when(add1.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(from_url, strip_unicode(add1)))


def canonical_interest(raw: Column) -> Column:
    """Canonical interest list: blank becomes the default, then the ordered replacements."""
    base = F.when(is_blank(raw), F.lit(DEFAULT_INTEREST)).otherwise(raw)
    return reduce(lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])), CATEGORY_REPLACEMENTS, base)


def primary_interest(interests: Column) -> Column:
    """Text before the first ``@`` (all of it when there is none)."""
    return F.substring_index(interests, "@", 1)


def day_range(ts: Column | str, day: dt.date) -> Column:
    """``ts`` falls on calendar day ``day``, written as a half-open range the scan can push down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = F.lit(day.isoformat()).cast("timestamp_ntz")
    end = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (c >= start) & (c < end)
