"""CSV exports as the original sources deliver them.

* The salary list is one Latin-1 file with `Name`, `Year` and `Salary`.
* Batting pages and advanced exports are one file per season
  (`{season}_stats.csv`, `fg_stats_{season}.csv`). Headers drift between
  seasons, so each file is read on its own and the seasons are appended by
  column name (a single multi-file read would align columns by position).
  Missing seasons are skipped; none at all is an error. The season comes from
  the file name and replaces any `Year` column in the file.

Values are read as text; pandas-style missing tokens become NULL, and the
declared numeric columns are cast (unreadable text becomes NULL).

`read_line_files` turns the same files into the line tables that the panel jobs
take. It finds columns by their header, keeps line breaks, outer white space and
the difference between a missing and an empty text, and leaves amounts as text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pyspark.sql.types import StructType

from panelforge.functions import clean_name, parse_amount, strip_rank_prefix
from panelforge.sources.tables import ADVANCED, BATTING, LINE_SCHEMAS, PANEL_SEASONS, PAY, PAY_FILE

ENCODING = "ISO-8859-1"
BATTING_FILES = "{year}_stats.csv"
ADVANCED_FILES = "fg_stats_{year}.csv"
# Text the original readers treat as missing (pandas' default NA tokens).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("encoding", ENCODING)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def _restore_repeated_headers(df: DataFrame) -> DataFrame:
    """Spark suffixes every copy of a repeated header with its position
    (`W1`, `W5`); name the first copy back `W` and later ones `W.1`, `W.2`."""
    header = df.columns
    fields = [f.name for f in df.schema.fields]
    renames: dict[str, str] = {}
    seen: dict[str, int] = {}
    for pos, name in enumerate(fields):
        base = name[: -len(str(pos))] if name.endswith(str(pos)) and name[: -len(str(pos))] in _bases(fields) else None
        if base is None:
            continue
        count = seen.get(base, 0)
        renames[name] = base if count == 0 else f"{base}.{count}"
        seen[base] = count + 1
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in header])


def _bases(fields: Sequence[str]) -> set[str]:
    bases: dict[str, int] = {}
    for pos, name in enumerate(fields):
        suffix = str(pos)
        if name.endswith(suffix) and len(name) > len(suffix):
            bases[name[: -len(suffix)]] = bases.get(name[: -len(suffix)], 0) + 1
    return {b for b, n in bases.items() if n > 1}


def null_missing_tokens(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(~F.col(f"`{c}`").isin(list(MISSING_TOKENS)), F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def cast_declared(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns that are present; others stay text."""
    return df.select(
        *[
            F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def read_salary_csv(spark: SparkSession, path: str) -> DataFrame:
    """The salary list with `Name_Clean` and the parsed `Salary_Numeric`."""
    df = null_missing_tokens(_restore_repeated_headers(_read_text_csv(spark, path)))
    df = cast_declared(df, {"Year": "int"})
    return df.withColumns({"Name_Clean": clean_name("Name"), "Salary_Numeric": parse_amount("Salary")})


def _read_period(
    spark: SparkSession, path: str, season: int, name_from_position: int, strip_rank: bool
) -> DataFrame | None:
    try:
        df = _read_text_csv(spark, path)
        df.schema
    except AnalysisException:
        return None
    df = null_missing_tokens(_restore_repeated_headers(df))
    if "Name" not in df.columns:
        source = df.columns[name_from_position]
        name = strip_rank_prefix(F.col(f"`{source}`")) if strip_rank else clean_name(F.col(f"`{source}`"))
    else:
        name = clean_name("Name")
    kept = [F.col(f"`{c}`") for c in df.columns if c != "Year"]
    return df.select(*kept, F.lit(season).alias("Year"), name.alias("Name_Clean"))


def read_period_files(
    spark: SparkSession,
    folder: str,
    seasons: Sequence[int],
    pattern: str,
    types: Mapping[str, str] | None = None,
    name_from_position: int = 1,
    strip_rank: bool = False,
) -> DataFrame:
    """One CSV per season appended by column name; absent columns are NULL."""
    frames = []
    for season in seasons:
        frame = _read_period(spark, f"{folder.rstrip('/')}/{pattern.format(year=season)}", season, name_from_position, strip_rank)
        if frame is not None:
            frames.append(frame)
    if not frames:
        raise FileNotFoundError(f"no {pattern} file for any listed season in {folder}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return cast_declared(out, types or {})


BATTING_TYPES = {"Rk": "int", "Age": "int", "PA": "int", "G": "int", "HR": "int", "WAR": "double", "Rpos": "double"}
ADVANCED_TYPES = {
    c: "double"
    for c in ("wOBA", "xwOBA", "wRC+", "BsR", "Off", "Def", "ISO", "BABIP", "AVG", "OBP", "SLG", "BB%", "K%", "WAR")
} | {"HR": "int", "PA": "int"}


def read_batting_pages(spark: SparkSession, folder: str, seasons: Sequence[int]) -> DataFrame:
    """Batting pages; the name is `Name`, else the second column."""
    return read_period_files(spark, folder, seasons, BATTING_FILES, BATTING_TYPES, name_from_position=1)


def read_advanced_exports(spark: SparkSession, folder: str, seasons: Sequence[int]) -> DataFrame:
    """Advanced exports; the name is `Name`, else the first column without its rank prefix."""
    return read_period_files(
        spark, folder, seasons, ADVANCED_FILES, ADVANCED_TYPES, name_from_position=0, strip_rank=True
    )


# Line tables ---------------------------------------------------------------

#: How a field keeps its exact text: quotes are doubled, a missing value is an empty
#: field and an empty text is a quoted one.
EXACT_TEXT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MISSING = "\0missing"  # what the reader puts into an empty field; "" would also match an empty text
_NUMBERED = 54  # bits for the lines of one export, where a source has no line ids


def column_key(header: str) -> str:
    """The column a printed header stands for: `wRC+` is `wrc_plus`, `BB%` is `bb_pct`."""
    return header.strip("\ufeff \t").lower().replace("%", "_pct").replace("+", "_plus").replace(" ", "_")


def _read_lines(spark: SparkSession, path: str, schema: StructType, place: int, encoding: str) -> DataFrame | None:
    """The lines of one export under the columns of `schema`; None where there is none."""
    try:
        raw = spark.read.options(multiLine=True, encoding=encoding, nullValue=_MISSING, **EXACT_TEXT).csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    raw = raw.toDF(*[f"{at}/{header}" for at, header in enumerate(_restore_repeated_headers(raw).columns)])
    found: dict[str, str] = {}
    for column in raw.columns:
        found.setdefault(column_key(column.split("/", 1)[1]), column)
    if "player" in schema.names and "player" not in found and "name" in found:
        found["player"] = found["name"]
    columns = {
        f.name: F.col(f"`{found[f.name]}`").try_cast(f.dataType) if f.name in found else F.lit(None).cast(f.dataType)
        for f in schema
    }
    if "line_id" not in found:
        # A file with line breaks inside fields is read in one piece, so this is file order.
        columns["line_id"] = F.monotonically_increasing_id() + F.lit(place << _NUMBERED)
    return raw.select(*[value.alias(name) for name, value in columns.items()])


def read_line_files(
    spark: SparkSession, folder: str, source: str, seasons: Sequence[int] = PANEL_SEASONS, encoding: str = "UTF-8"
) -> DataFrame:
    """The lines of one source (`season_batting`, `season_advanced` or `pay_records`) from
    its CSV files in `folder`, with the columns and types of that table.

    A file may also be a folder of parts with the same header, which are read side by side.
    Files may order their columns differently; columns that a file lacks are NULL, and so
    is text in a number's place. Salaries stay text. Lines without a `line_id` are numbered
    in file order. Per-season files that are absent are skipped; a source without any file
    raises FileNotFoundError. `source_file` is the name of the file, except for salary
    lines that carry one.
    """
    schema = StructType.fromDDL(LINE_SCHEMAS[source])
    patterns = {BATTING: BATTING_FILES, ADVANCED: ADVANCED_FILES, PAY: PAY_FILE}
    names = dict.fromkeys(patterns[source].format(year=season) for season in seasons)
    lines = None
    for place, name in enumerate(names):
        read = _read_lines(spark, f"{folder.rstrip('/')}/{name}", schema, place, encoding)
        if read is None:
            continue
        given = F.coalesce("source_file", F.lit(name)) if source == PAY else F.lit(name)
        read = read.withColumn("source_file", given)
        lines = read if lines is None else lines.union(read)
    if lines is None:
        raise FileNotFoundError(f"no {patterns[source]} file for any listed season in {folder}")
    return lines
