-- Shared definitions for the reference queries (DuckDB dialect): loaded lines,
-- award history, the join-then-rank panel and both floored panel variants.
batting_loaded AS (
    SELECT * FROM (
        SELECT line_id,
               CAST(NULLIF(regexp_extract(source_file, '(^|/)([0-9]{4})_stats\.csv$', 2), '') AS INTEGER) AS year,
               source_file, loaded_at, rk, player,
               regexp_replace(replace(replace(player, '*', ''), '#', ''),
                              '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name_clean,
               age, team, lg, g, pa, hr, ba, ops, war, rpos, pos, awards
        FROM season_batting
    ) WHERE year IN (2017, 2018, 2019, 2021, 2022, 2023, 2024)
),
advanced_loaded AS (
    SELECT * FROM (
        SELECT line_id,
               CAST(NULLIF(regexp_extract(source_file, '(^|/)fg_stats_([0-9]{4})\.csv$', 2), '') AS INTEGER) AS year,
               source_file, loaded_at, name,
               regexp_replace(replace(replace(name, '*', ''), '#', ''),
                              '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name_clean,
               team, pa, hr, avg, obp, slg, woba, xwoba, wrc_plus, bsr, off, def, iso, babip,
               bb_pct, k_pct, war
        FROM season_advanced
    ) WHERE year IN (2017, 2018, 2019, 2021, 2022, 2023, 2024)
),
pay_all AS (
    SELECT *,
           regexp_full_match(digits, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS readable
    FROM (
        SELECT *,
               regexp_replace(replace(replace(salary, '$', ''), ',', ''),
                              '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS digits,
               regexp_replace(replace(replace(name, '*', ''), '#', ''),
                              '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name_clean
        FROM pay_records
    )
),
pay_loaded AS (
    SELECT line_id, year, source_file, loaded_at, name, name_clean, salary,
           CASE WHEN readable THEN CAST(digits AS DOUBLE) END AS salary_numeric, team
    FROM pay_all
    WHERE salary IS NULL OR readable
),
pay_bad AS (
    SELECT line_id, name, year, salary, 'unparseable salary' AS reason
    FROM pay_all
    WHERE salary IS NOT NULL AND NOT readable
),
award_history AS (
    SELECT line_id, name_clean, year,
           CAST(SUM(CASE WHEN awards LIKE '%MVP%' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS mvp_5yr,
           CAST(SUM(CASE WHEN awards LIKE '%SS%' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS ss_5yr,
           CAST(SUM(CASE WHEN awards LIKE '%GG%' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS gg_5yr,
           CAST(SUM(CASE WHEN awards LIKE '%AS%' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS as_5yr
    FROM batting_loaded
    WHERE name_clean IS NOT NULL
    WINDOW w AS (PARTITION BY name_clean ORDER BY year, pa DESC NULLS LAST, line_id
                 ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
joined_lines AS (
    SELECT b.*, a.line_id AS a_line_id, a.wrc_plus, a.woba, a.xwoba, a.bsr, a.off, a.def, a.iso,
           a.babip, a.avg AS f_avg, a.obp AS f_obp, a.slg AS f_slg, a.hr AS f_hr, a.bb_pct,
           a.k_pct, a.war AS war_fg, s.salary_numeric AS target_salary,
           s.line_id AS s_line_id
    FROM batting_loaded b
    JOIN advanced_loaded a ON lower(b.name_clean) = lower(a.name_clean) AND b.year = a.year
    JOIN pay_loaded s ON lower(b.name_clean) = lower(s.name_clean) AND b.year = s.year
    WHERE s.salary_numeric > 0
),
kept_matches AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY name_clean, year
                                     ORDER BY pa DESC NULLS LAST, line_id, target_salary DESC, a_line_id,
                                              s_line_id) AS rn
        FROM joined_lines
    ) WHERE rn = 1
),
panel_unfloored AS (
    SELECT k.name_clean, k.year, k.team, k.age, k.lg, k.g, k.pa, k.hr, k.ba, k.ops,
           k.war AS war_bref, k.rpos, k.pos, k.awards, k.wrc_plus, k.woba, k.xwoba, k.bsr, k.off,
           k.def, k.iso, k.babip, k.f_avg, k.f_obp, k.f_slg, k.f_hr, k.bb_pct, k.k_pct, k.war_fg,
           k.target_salary,
           coalesce(h.mvp_5yr, 0) AS mvp_5yr, coalesce(h.ss_5yr, 0) AS ss_5yr,
           coalesce(h.gg_5yr, 0) AS gg_5yr, coalesce(h.as_5yr, 0) AS as_5yr,
           CAST(10 * coalesce(h.mvp_5yr, 0) + 3 * coalesce(h.ss_5yr, 0) + 2 * coalesce(h.gg_5yr, 0)
                + coalesce(h.as_5yr, 0) AS BIGINT) AS career_award_score,
           k.line_id AS batting_line_id
    FROM kept_matches k
    LEFT JOIN award_history h ON h.line_id = k.line_id
),
panel_temporal AS (
    SELECT u.* EXCLUDE (batting_line_id), f.min_salary,
           CAST((SELECT min_salary FROM season_floors WHERE year = 2024) AS DOUBLE) / f.min_salary AS inflation_factor,
           u.target_salary * (CAST((SELECT min_salary FROM season_floors WHERE year = 2024) AS DOUBLE) / f.min_salary) AS salary_real,
           CASE WHEN u.age >= 31 THEN 1 ELSE 0 END AS is_veteran,
           CASE WHEN upper(u.pos) LIKE '%2%' THEN 'Catcher'
                WHEN upper(u.pos) LIKE '%3%' THEN 'First Base'
                WHEN upper(u.pos) LIKE '%4%' THEN 'Second Base'
                WHEN upper(u.pos) LIKE '%5%' THEN 'Third Base'
                WHEN upper(u.pos) LIKE '%6%' THEN 'Shortstop'
                WHEN upper(u.pos) LIKE '%7%' OR upper(u.pos) LIKE '%8%' OR upper(u.pos) LIKE '%9%' THEN 'Outfield'
                WHEN upper(u.pos) LIKE '%D%' THEN 'DH'
                ELSE 'Other' END AS pos_group
    FROM panel_unfloored u
    JOIN season_floors f ON f.year = u.year
    WHERE u.target_salary >= f.min_salary
),
panel_holdout AS (
    SELECT u.* EXCLUDE (batting_line_id),
           CASE WHEN u.age >= 28 THEN 1 ELSE 0 END AS is_veteran,
           CASE WHEN upper(u.pos) LIKE '%2%' THEN 'Catcher'
                WHEN upper(u.pos) LIKE '%3%' OR upper(u.pos) LIKE '%4%' OR upper(u.pos) LIKE '%5%'
                     OR upper(u.pos) LIKE '%6%' THEN 'Infield'
                WHEN upper(u.pos) LIKE '%7%' OR upper(u.pos) LIKE '%8%' OR upper(u.pos) LIKE '%9%' THEN 'Outfield'
                WHEN upper(u.pos) LIKE '%D%' THEN 'DH'
                ELSE 'Other' END AS pos_group,
           CAST(u.age * u.age AS INTEGER) AS age_squared
    FROM panel_unfloored u
    WHERE u.target_salary >= 700000
)
