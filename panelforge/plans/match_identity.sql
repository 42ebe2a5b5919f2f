, players AS (
    SELECT k.year, b.player_id AS b, a.player_id AS a, s.player_id AS s
    FROM kept_matches k
    LEFT JOIN batting_players b ON b.line_id = k.line_id
    LEFT JOIN advanced_players a ON a.line_id = k.a_line_id
    LEFT JOIN pay_players s ON s.line_id = k.s_line_id
),
kinds AS (
    SELECT year, CASE WHEN b = a AND b = s THEN 'same' WHEN b != a OR b != s OR a != s THEN 'mixed' ELSE 'unclear' END AS kind
    FROM players
),
complete AS (
    SELECT b.year, p.player_id FROM batting_loaded b JOIN batting_players p USING (line_id) WHERE player_id IS NOT NULL
    INTERSECT SELECT a.year, p.player_id FROM advanced_loaded a JOIN advanced_players p USING (line_id)
    INTERSECT SELECT s.year, p.player_id FROM pay_loaded s JOIN pay_players p USING (line_id) WHERE s.salary_numeric > 0
)
SELECT y.year,
       (SELECT count(*) FROM kinds k WHERE k.year = y.year) AS matches,
       (SELECT count(*) FROM kinds k WHERE k.year = y.year AND kind = 'same') AS same_player,
       (SELECT count(*) FROM kinds k WHERE k.year = y.year AND kind = 'mixed') AS mixed,
       (SELECT count(*) FROM kinds k WHERE k.year = y.year AND kind = 'unclear') AS unclear,
       (SELECT count(*) FROM complete c WHERE c.year = y.year) AS complete_players,
       (SELECT count(*) FROM complete c WHERE c.year = y.year
        AND NOT EXISTS (SELECT 1 FROM players p WHERE p.year = c.year AND p.b = c.player_id)) AS lost_players
FROM (VALUES (2017), (2018), (2019), (2021), (2022), (2023), (2024)) y(year)
