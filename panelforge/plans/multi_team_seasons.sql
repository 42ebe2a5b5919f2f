SELECT p.name_clean, p.year, c.n AS batting_lines, p.team AS kept_team,
       coalesce(regexp_full_match(p.team, '[0-9]TM'), false) AS kept_is_total
FROM panel_temporal p
JOIN (SELECT name_clean, year, count(*) AS n FROM batting_loaded WHERE name_clean IS NOT NULL
      GROUP BY name_clean, year HAVING count(*) > 1) c
  ON c.name_clean = p.name_clean AND c.year = p.year
