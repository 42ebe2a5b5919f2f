"""Column expressions: name cleaning, currency parsing, codes and formatting."""

from panelforge.functions.text import (
    clean_name,
    fold_accents,
    match_key,
    repair_decoding,
    strip_rank_prefix,
)
from panelforge.functions.money import is_decimal_text, parse_amount, currency_digits
from panelforge.functions.codes import (
    COARSE_POSITION_RULES,
    FINE_POSITION_RULES,
    AWARD_TOKENS,
    AWARD_WEIGHTS,
    award_flag,
    position_group,
    weighted_score,
)

__all__ = [
    "clean_name",
    "fold_accents",
    "match_key",
    "repair_decoding",
    "strip_rank_prefix",
    "is_decimal_text",
    "parse_amount",
    "currency_digits",
    "COARSE_POSITION_RULES",
    "FINE_POSITION_RULES",
    "AWARD_TOKENS",
    "AWARD_WEIGHTS",
    "award_flag",
    "position_group",
    "weighted_score",
]
