"""Reference SQL (DuckDB dialect) for the profiling jobs.

Built from the panel's column list, so each statement spells out every column
or column pair the way a hand-written query would.
"""

from __future__ import annotations

from panelforge.plans.panel import TEMPORAL_COLUMNS
from panelforge.plans.profiling import TREND_FEATURES, VIF_CANDIDATES
from panelforge.plans.reference_sql import with_shared

# Panel columns typed int, bigint or double.
PANEL_NUMERIC = tuple(
    c for c in TEMPORAL_COLUMNS if c not in ("name_clean", "team", "lg", "pos", "awards", "pos_group")
)


def _q(c: str) -> str:
    return f'"{c}"'


NULL_PROFILE_SQL = with_shared(
    "SELECT CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank,\n"
    "       column_name, null_count FROM (\n"
    + "\n    UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) - count({_q(c)}) AS BIGINT) AS null_count FROM panel_temporal"
        for c in TEMPORAL_COLUMNS
    )
    + "\n) ORDER BY rank LIMIT 10"
)

DESCRIBE_NUMERIC_SQL = with_shared(
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count({_q(c)}) AS count, avg({_q(c)}) AS mean, "
        f"stddev_samp({_q(c)}) AS std, CAST(min({_q(c)}) AS DOUBLE) AS min, "
        f"quantile_cont({_q(c)}, 0.25) AS q25, quantile_cont({_q(c)}, 0.5) AS q50, "
        f"quantile_cont({_q(c)}, 0.75) AS q75, CAST(max({_q(c)}) AS DOUBLE) AS max FROM panel_temporal"
        for c in PANEL_NUMERIC
    )
)

AGE_SALARY_PROFILE_SQL = with_shared(
    "SELECT age, median(salary_real) AS median_salary_real, avg(war_bref) AS mean_war_bref, count(*) AS rows\n"
    "FROM panel_temporal WHERE age IS NOT NULL GROUP BY age"
)

POSITION_GROUP_COUNTS_SQL = with_shared(
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pos_group) AS INTEGER) AS rank, pos_group,\n"
    "       count(*) AS rows FROM panel_temporal GROUP BY pos_group"
)

TEAM_MEDIAN_RANKING_SQL = with_shared(
    "SELECT CAST(row_number() OVER (ORDER BY median(salary_real) DESC, team) AS INTEGER) AS rank, team,\n"
    "       median(salary_real) AS median_salary_real, count(*) AS rows\n"
    "FROM panel_temporal WHERE team IS NOT NULL GROUP BY team"
)

COMPLETE_FEATURE_ROWS_SQL = with_shared(
    "SELECT name_clean, year, "
    + ", ".join(f"CAST({_q(c)} AS DOUBLE) AS {_q(c)}" for c in VIF_CANDIDATES)
    + "\nFROM panel_temporal WHERE "
    + " AND ".join(f"{_q(c)} IS NOT NULL" for c in VIF_CANDIDATES)
)


def _histogram(values_sql: str, bins: int, with_name: bool) -> str:
    name = "column_name, " if with_name else ""
    group = " GROUP BY column_name" if with_name else ""
    join_on = "r.column_name = v.column_name AND " if with_name else ""
    return (
        f"SELECT {('r.column_name, ' if with_name else '')}CAST(b.bin AS INTEGER) AS bin,\n"
        f"       r.lo + (b.bin - 1) * r.w AS lower, r.lo + b.bin * r.w AS upper,\n"
        f"       CAST(count(v.x) AS BIGINT) AS rows\n"
        f"FROM (SELECT {name}min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {float(bins)} AS w\n"
        f"      FROM ({values_sql}) WHERE x IS NOT NULL{group}) r\n"
        f"CROSS JOIN generate_series(1, {bins}) b(bin)\n"
        f"LEFT JOIN ({values_sql}) v ON {join_on}v.x IS NOT NULL AND\n"
        f"     (CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((v.x - r.lo) / r.w) + 1, {bins}) END) = b.bin\n"
        f"GROUP BY {('r.column_name, ' if with_name else '')}b.bin, r.lo, r.w"
    )


HISTOGRAM_SALARY_SQL = with_shared(_histogram("SELECT target_salary AS x FROM panel_unfloored", 50, False))
HISTOGRAM_LOG_SALARY_SQL = with_shared(_histogram("SELECT ln(1 + target_salary) AS x FROM panel_unfloored", 30, False))
HISTOGRAM_FEATURES_SQL = with_shared(
    _histogram(
        "\n UNION ALL ".join(
            f"SELECT '{c}' AS column_name, CAST({_q(c)} AS DOUBLE) AS x FROM panel_temporal" for c in PANEL_NUMERIC
        ),
        30,
        True,
    )
)

DENSITY_CURVE_SQL = with_shared(
    "SELECT CAST(k AS INTEGER) AS point, s.lo + k * (s.hi - s.lo) / 199 AS x,\n"
    "       s.n * ((s.hi - s.lo) / 50) * (1 / (s.n * s.h)) *\n"
    "       sum(exp(-0.5 * power((s.lo + k * (s.hi - s.lo) / 199 - v.target_salary) / s.h, 2)) / sqrt(2 * pi())) AS density\n"
    "FROM (SELECT count(*) AS n, min(target_salary) AS lo, max(target_salary) AS hi,\n"
    "             stddev_samp(target_salary) * power(count(*), -0.2) AS h\n"
    "      FROM panel_unfloored WHERE target_salary IS NOT NULL) s\n"
    "CROSS JOIN generate_series(0, 199) g(k)\n"
    "JOIN panel_unfloored v ON v.target_salary IS NOT NULL\n"
    "WHERE s.n >= 2 AND s.h > 0\n"
    "GROUP BY k, s.lo, s.hi, s.n, s.h"
)


def _box(grouping: str) -> str:
    return (
        f"SELECT '{grouping}' AS grouping, CAST(q.grp AS VARCHAR) AS grp, q.q1, q.median, q.q3,\n"
        f"       min(p.salary_real) FILTER (WHERE p.salary_real >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,\n"
        f"       max(p.salary_real) FILTER (WHERE p.salary_real <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,\n"
        f"       NULL AS outliers, count(*) AS rows\n"
        f"FROM (SELECT {grouping} AS grp, quantile_cont(salary_real, 0.25) AS q1, quantile_cont(salary_real, 0.5) AS median,\n"
        f"             quantile_cont(salary_real, 0.75) AS q3\n"
        f"      FROM panel_temporal WHERE {grouping} IS NOT NULL AND salary_real IS NOT NULL GROUP BY {grouping}) q\n"
        f"JOIN panel_temporal p ON p.{grouping} = q.grp AND p.salary_real IS NOT NULL\n"
        f"GROUP BY q.grp, q.q1, q.median, q.q3"
    )


BOX_STATS_SQL = with_shared(
    "SELECT b.grouping, b.grp, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high,\n"
    "       CAST(count(*) FILTER (WHERE p.salary_real < b.whisker_low OR p.salary_real > b.whisker_high) AS BIGINT) AS outliers,\n"
    "       b.rows\n"
    f"FROM ({_box('pos_group')}\n UNION ALL\n {_box('team')}) b\n"
    "JOIN panel_temporal p ON p.salary_real IS NOT NULL AND\n"
    "     CAST(CASE WHEN b.grouping = 'pos_group' THEN p.pos_group ELSE p.team END AS VARCHAR) = b.grp\n"
    "GROUP BY ALL"
)


def _pairs() -> list[tuple[str, str]]:
    cols = list(PANEL_NUMERIC)
    return [(a, b) for i, a in enumerate(cols) for b in cols[i:]]


_CORR_UPPER = "\n UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count(*) >= 2 AND stddev_pop({_q(a)}) > 0 AND stddev_pop({_q(b)}) > 0 "
    f"THEN covar_pop({_q(a)}, {_q(b)}) / (stddev_pop({_q(a)}) * stddev_pop({_q(b)})) END AS r, "
    f"count(*) AS pairs FROM panel_temporal WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL"
    for a, b in _pairs()
)

CORRELATION_MATRIX_SQL = with_shared(
    f"SELECT * FROM ({_CORR_UPPER}) UNION ALL\n"
    f"SELECT col_b AS col_a, col_a AS col_b, r, pairs FROM ({_CORR_UPPER}) WHERE col_a <> col_b"
)

_POSITIONS = " UNION ALL ".join(f"SELECT '{c}' AS c, {i} AS pos" for i, c in enumerate(TEMPORAL_COLUMNS, start=1))

CORRELATED_PAIRS_SQL = with_shared(
    "SELECT CAST(row_number() OVER (ORDER BY m.r DESC, m.col_a, m.col_b) AS INTEGER) AS rank,\n"
    "       m.col_a AS feature_a, m.col_b AS feature_b, m.r\n"
    f"FROM ({_CORR_UPPER} UNION ALL SELECT col_b, col_a, r, pairs FROM ({_CORR_UPPER}) WHERE col_a <> col_b) m\n"
    f"JOIN ({_POSITIONS}) pa ON pa.c = m.col_a JOIN ({_POSITIONS}) pb ON pb.c = m.col_b\n"
    "WHERE pa.pos > pb.pos AND abs(m.r) > 0.9"
)

LINEAR_TREND_SQL = with_shared(
    "\nUNION ALL ".join(
        f"SELECT '{f}' AS feature, count(*) AS n,\n"
        f"  CASE WHEN count(*) >= 3 AND regr_sxx(salary_real, {_q(f)}) > 0 THEN regr_slope(salary_real, {_q(f)}) END AS slope,\n"
        f"  CASE WHEN count(*) >= 3 AND regr_sxx(salary_real, {_q(f)}) > 0 THEN regr_intercept(salary_real, {_q(f)}) END AS intercept,\n"
        f"  CASE WHEN count(*) >= 3 AND regr_sxx(salary_real, {_q(f)}) > 0 THEN power(corr(salary_real, {_q(f)}), 2) END AS r2,\n"
        f"  CASE WHEN count(*) >= 3 AND regr_sxx(salary_real, {_q(f)}) > 0 THEN sqrt((regr_syy(salary_real, {_q(f)}) - regr_slope(salary_real, {_q(f)}) * regr_sxy(salary_real, {_q(f)})) / (count(*) - 2) / regr_sxx(salary_real, {_q(f)})) END AS slope_se,\n"
        f"  CASE WHEN count(*) >= 3 AND regr_sxx(salary_real, {_q(f)}) > 0 THEN sqrt((regr_syy(salary_real, {_q(f)}) - regr_slope(salary_real, {_q(f)}) * regr_sxy(salary_real, {_q(f)})) / (count(*) - 2) * (1.0 / count(*) + power(avg({_q(f)}), 2) / regr_sxx(salary_real, {_q(f)}))) END AS intercept_se\n"
        f"FROM panel_temporal WHERE {_q(f)} IS NOT NULL AND salary_real IS NOT NULL"
        for f in TREND_FEATURES
    )
)

SEASON_OVER_SEASON_SQL = with_shared(
    "SELECT name_clean, year, salary_real, war_bref,\n"
    "       lag(year) OVER w AS prev_year, lag(salary_real) OVER w AS prev_salary_real,\n"
    "       lag(war_bref) OVER w AS prev_war_bref,\n"
    "       (salary_real - lag(salary_real) OVER w) / lag(salary_real) OVER w * 100.0 AS salary_change_pct,\n"
    "       war_bref - lag(war_bref) OVER w AS war_change\n"
    "FROM panel_temporal WINDOW w AS (PARTITION BY name_clean ORDER BY year)"
)
