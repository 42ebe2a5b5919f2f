"""Column expressions on hand-made edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelforge.functions import (
    COARSE_POSITION_RULES,
    FINE_POSITION_RULES,
    award_flag,
    clean_name,
    fold_accents,
    is_decimal_text,
    parse_amount,
    position_group,
    strip_rank_prefix,
)


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r.y for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_clean_name_strips_markers_and_unicode_space(spark):
    # Made-up names with markers, tabs and no-break spaces.
    got = _one(spark, clean_name, ["A*nn Vale#\t", " Bo Reyes*", "Cy Núñez", None, "#*"])
    assert got == ["Ann Vale", "Bo Reyes", "Cy Núñez", None, ""]


def test_strip_rank_prefix(spark):
    got = _one(spark, strip_rank_prefix, ["12 Bo Reyes*", "٣٤Ann Vale", "Vale 2nd", None])
    assert got == ["Bo Reyes", "Ann Vale", "Vale 2nd", None]
    again = _one(spark, strip_rank_prefix, got)
    assert again == got


def test_currency_parsing(spark):
    values = ["$1,250,000", "1,234,500", " 1234500 ", "$0", "-5", None, "abc", "$1.2M", "TBD", "", "1.5"]
    amounts = _one(spark, parse_amount, values)
    assert amounts == [1250000.0, 1234500.0, 1234500.0, 0.0, -5.0, None, None, None, None, None, 1.5]
    readable = _one(spark, is_decimal_text, values)
    assert readable == [True, True, True, True, True, None, False, False, False, False, True]


def test_position_groups(spark):
    values = ["*6/D", "*8/3", "2", "D/H", "1", None, "54"]
    fine = _one(spark, lambda c: position_group(c, FINE_POSITION_RULES), values)
    coarse = _one(spark, lambda c: position_group(c, COARSE_POSITION_RULES), values)
    assert fine == ["Shortstop", "First Base", "Catcher", "DH", "Other", "Other", "Second Base"]
    assert coarse == ["Infield", "Infield", "Catcher", "DH", "Other", "Other", "Infield"]


def test_award_flags_are_case_sensitive_substrings(spark):
    values = ["AS,MVP-12", "mvp", None, "SS,GG"]
    assert _one(spark, lambda c: award_flag(c, "MVP"), values) == [1, 0, 0, 0]
    assert _one(spark, lambda c: award_flag(c, "GG"), values) == [0, 0, 0, 1]


def test_fold_accents(spark):
    # Mis-decoded text is folded but not repaired: it still differs from the intended "é".
    assert _one(spark, fold_accents, ["núñez", "çé", "Ã©", None]) == ["nunez", "ce", "A©", None]
