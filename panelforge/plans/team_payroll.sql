, salaries AS (
    SELECT p.player_id, s.year, max(s.salary_numeric) AS salary
    FROM pay_loaded s JOIN pay_players p USING (line_id)
    WHERE s.salary_numeric > 0 AND p.player_id IS NOT NULL GROUP BY ALL
),
played AS (
    SELECT p.player_id, b.year, b.team, greatest(coalesce(b.pa, 0), 0) AS share, b.war
    FROM batting_loaded b JOIN batting_players p USING (line_id)
    WHERE p.player_id IS NOT NULL AND b.team NOT IN ('2TM', '3TM')
    QUALIFY row_number() OVER (PARTITION BY p.player_id, b.year, b.team ORDER BY b.pa DESC NULLS LAST, b.line_id) = 1
),
paid AS (
    SELECT *, CASE WHEN sum(share) OVER season = 0 THEN salary / count(*) OVER season
                   ELSE salary * share / sum(share) OVER season END AS pay
    FROM played JOIN salaries USING (player_id, year) WINDOW season AS (PARTITION BY player_id, year)
),
teams AS (
    SELECT year, team, count(*) AS players, sum(pay) AS payroll,
           round(sum(CASE WHEN war IS NULL OR isnan(war) THEN 0 ELSE war END), 1) AS war
    FROM paid GROUP BY ALL
)
SELECT *, CASE WHEN war > 0 THEN payroll / war END AS pay_per_win FROM teams
