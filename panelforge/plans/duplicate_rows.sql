SELECT * FROM (
    SELECT b.line_id AS batting_line_id, a.line_id AS advanced_line_id, b.name_clean, b.year, b.team, b.pa,
           count(*) OVER (PARTITION BY b.name_clean, b.year) AS pairs
    FROM batting_loaded b
    JOIN advanced_loaded a ON lower(b.name_clean) = lower(a.name_clean) AND b.year = a.year
) WHERE pairs > 1
