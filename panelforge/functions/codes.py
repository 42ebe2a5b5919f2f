"""Packed position and award codes.

Positions are packed strings such as `*6/D` and awards are lists such as
`AS,MVP-3,GG`. Both are searched by substring, never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fine position groups: the first rule with a character in the upper-cased
# position string wins; nothing matching (or NULL) is "Other".
FINE_POSITION_RULES: tuple[tuple[str, str], ...] = (
    ("2", "Catcher"),
    ("3", "First Base"),
    ("4", "Second Base"),
    ("5", "Third Base"),
    ("6", "Shortstop"),
    ("789", "Outfield"),
    ("D", "DH"),
)

# Coarse position groups used by the holdout panel, same rule semantics.
COARSE_POSITION_RULES: tuple[tuple[str, str], ...] = (
    ("2", "Catcher"),
    ("3456", "Infield"),
    ("789", "Outfield"),
    ("D", "DH"),
)

# Award codes counted by the history window (case-sensitive substrings) and
# their weights in the career award score.
AWARD_TOKENS: tuple[str, ...] = ("MVP", "SS", "GG", "AS")
AWARD_WEIGHTS: dict[str, int] = {"MVP": 10, "SS": 3, "GG": 2, "AS": 1}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_group(
    c: Column | str, rules: Sequence[tuple[str, str]], default: str = "Other"
) -> Column:
    """Group label of a packed position string by ordered character rules."""
    upper = F.upper(_col(c))
    expr = None
    for chars, label in rules:
        hit = F.lit(False)
        for ch in chars:
            hit = hit | upper.contains(ch)
        hit = F.coalesce(hit, F.lit(False))
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return expr.otherwise(default)


def award_flag(c: Column | str, token: str) -> Column:
    """1 if the award list contains `token` (case-sensitive), else 0; NULL gives 0."""
    return F.when(_col(c).contains(token), 1).otherwise(0)


def weighted_score(counts: dict[str, Column | str], weights: dict[str, int]) -> Column:
    """Sum of `coalesce(count, 0) * weight` as bigint."""
    total = F.lit(0).cast("bigint")
    for token, weight in weights.items():
        total = total + F.coalesce(_col(counts[token]).cast("bigint"), F.lit(0)) * F.lit(weight)
    return total
