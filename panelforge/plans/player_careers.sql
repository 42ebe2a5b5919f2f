, seasons AS (
    SELECT p.player_id, b.* FROM batting_loaded b JOIN batting_players p USING (line_id)
    WHERE p.player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.player_id, b.year ORDER BY b.pa DESC NULLS LAST, b.line_id) = 1
),
salaries AS (
    SELECT p.player_id, s.year, max(s.salary_numeric) AS salary
    FROM pay_loaded s JOIN pay_players p USING (line_id) WHERE s.salary_numeric > 0 GROUP BY ALL
)
SELECT player_id, arg_max(struct_pack(n := name_clean), year).n AS name_clean,
       min(year) AS first_year, max(year) AS last_year, count(*) AS seasons,
       CAST(sum(pa) AS BIGINT) AS pa, CAST(sum(hr) AS BIGINT) AS hr, sum(war) AS war, count(salary) AS paid_seasons,
       sum(salary * (SELECT min_salary FROM season_floors WHERE year = 2024) / f.min_salary) AS pay_real
FROM seasons LEFT JOIN salaries USING (player_id, year) LEFT JOIN season_floors f USING (year)
WHERE player_id IS NOT NULL GROUP BY player_id
