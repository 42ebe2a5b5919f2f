SELECT name_clean, year, count(*) AS matches
FROM joined_lines
GROUP BY name_clean, year
HAVING count(*) > 1
