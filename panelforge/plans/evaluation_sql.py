"""Reference SQL (DuckDB dialect) for the fold, split-free and stand-in
evaluation jobs. Positions come from a global `row_number`, which is fine for
a reference but is exactly what the Spark jobs avoid."""

from __future__ import annotations

from panelforge.plans.reference_sql import with_shared

_FOLDS = """,
positioned AS (
    SELECT name_clean, year, row_number() OVER (ORDER BY year, name_clean COLLATE "binary") - 1 AS pos,
           count(*) OVER () AS n
    FROM panel_temporal
),
fold_roles AS (
    SELECT p.name_clean, p.year, CAST(k.fold AS INTEGER) AS fold,
           CASE WHEN p.pos < p.n - (6 - k.fold) * (p.n // 6) THEN 'train' ELSE 'test' END AS role
    FROM positioned p CROSS JOIN generate_series(1, 5) k(fold)
    WHERE p.pos <= p.n - (5 - k.fold) * (p.n // 6) - 1
),
labelled AS (SELECT *, ln(1 + salary_real) AS label FROM panel_temporal),
long_rows AS (
    SELECT l.name_clean, l.year, r.fold, r.role, l.label, m.model,
           CASE m.model WHEN 'by_pos_group' THEN CAST(l.pos_group AS VARCHAR)
                        WHEN 'by_team' THEN CAST(l.team AS VARCHAR)
                        ELSE CAST(l.age AS VARCHAR) END AS grp
    FROM labelled l JOIN fold_roles r ON r.name_clean = l.name_clean AND r.year = l.year
    CROSS JOIN (VALUES ('by_pos_group'), ('by_team'), ('by_age')) m(model)
),
group_means AS (
    SELECT fold, model, grp, avg(label) AS m FROM long_rows
    WHERE role = 'train' AND grp IS NOT NULL GROUP BY fold, model, grp
),
overall_means AS (
    SELECT fold, model, avg(label) AS m FROM long_rows WHERE role = 'train' GROUP BY fold, model
),
stand_in AS (
    SELECT t.name_clean, t.year, t.fold, t.model, t.label, coalesce(g.m, o.m) AS prediction
    FROM long_rows t
    LEFT JOIN group_means g ON g.fold = t.fold AND g.model = t.model AND g.grp = t.grp
    LEFT JOIN overall_means o ON o.fold = t.fold AND o.model = t.model
    WHERE t.role = 'test'
),
fold_metric_rows AS (
    SELECT s.model, s.fold,
           (SELECT count(*) FROM fold_roles f WHERE f.fold = s.fold AND f.role = 'train') AS n_train,
           count(*) AS n_test,
           avg(abs((exp(label) - 1) - (exp(prediction) - 1))) AS mae,
           100 * avg(abs((exp(label) - 1) - (exp(prediction) - 1)) / greatest(abs(exp(label) - 1), 2.220446049250313e-16)) AS mape,
           1 - sum(power(label - prediction, 2)) / (var_pop(label) * count(*)) AS r2
    FROM stand_in s GROUP BY s.model, s.fold
),
residuals AS (
    SELECT p.name_clean, p.year, p.age, p.team, p.salary_real AS actual, exp(s.prediction) - 1 AS predicted,
           p.salary_real - (exp(s.prediction) - 1) AS residual, abs(p.salary_real - (exp(s.prediction) - 1)) AS absolute_error
    FROM stand_in s JOIN panel_temporal p ON p.name_clean = s.name_clean AND p.year = s.year
    WHERE s.fold = 5 AND s.model = 'by_pos_group'
),
banded AS (
    SELECT *, CASE WHEN actual > 0 AND actual <= 2000000 THEN 'Under $2M'
                   WHEN actual > 2000000 AND actual <= 10000000 THEN '$2M-$10M'
                   WHEN actual > 10000000 AND actual <= 20000000 THEN '$10M-$20M'
                   WHEN actual > 20000000 THEN 'Over $20M' END AS salary_range
    FROM residuals
)
"""


def _compose(body: str) -> str:
    """Shared CTEs, the fold and stand-in CTEs above, then `body`."""
    return with_shared("").rstrip() + _FOLDS + body


EXPANDING_FOLDS_SQL = _compose("SELECT name_clean, year, fold, role FROM fold_roles")
FOLD_PERIODS_SQL = _compose(
    "SELECT fold, year, count(*) AS test_rows FROM fold_roles WHERE role = 'test' GROUP BY fold, year"
)
GROUP_MEAN_CROSS_VALIDATION_SQL = _compose(
    "SELECT model, fold, n_train, n_test, mae, mape, r2 FROM fold_metric_rows"
)
GROUP_MEAN_METRICS_SQL = _compose(
    "SELECT model, mae, mape, r2, CAST(row_number() OVER (ORDER BY mape, model) AS INTEGER) AS rank\n"
    "FROM fold_metric_rows WHERE fold = 5"
)
RESIDUAL_TABLE_SQL = _compose("SELECT * FROM residuals")
VALUE_BANDS_SQL = _compose("SELECT name_clean, year, actual, salary_range FROM banded")
RESIDUAL_BAND_STATS_SQL = _compose(
    "SELECT CAST(o.band_order AS INTEGER) AS band_order, o.salary_range, avg(b.residual) AS mean_residual,\n"
    "       stddev_samp(b.residual) AS std_residual, count(b.residual) AS rows\n"
    "FROM (VALUES (1, 'Under $2M'), (2, '$2M-$10M'), (3, '$10M-$20M'), (4, 'Over $20M')) o(band_order, salary_range)\n"
    "LEFT JOIN banded b ON b.salary_range = o.salary_range\n"
    "GROUP BY o.band_order, o.salary_range"
)
TOP_ERRORS_SQL = _compose(
    "SELECT CAST(row_number() OVER (ORDER BY absolute_error DESC, year, name_clean COLLATE \"binary\") AS INTEGER) AS rank,\n"
    "       name_clean, year, age, team, actual, predicted, residual, absolute_error\n"
    "FROM residuals ORDER BY rank LIMIT 10"
)
FORMAT_REPORT_SQL = _compose(
    "SELECT model, '$' || format('{:,.0f}', avg(mae)) AS mae_text, '±$' || format('{:,.0f}', stddev_pop(mae)) AS mae_std_text,\n"
    "       format('{:.2f}', avg(mape)) || '%' AS mape_text, format('{:.4f}', avg(r2)) AS r2_text\n"
    "FROM fold_metric_rows GROUP BY model"
)
