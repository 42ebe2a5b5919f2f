SELECT y.year,
       count(b.key) AS batting_keys,
       count(b.key) FILTER (WHERE a.key IS NOT NULL) AS with_advanced,
       count(b.key) FILTER (WHERE s.key IS NOT NULL) AS with_salary,
       count(b.key) FILTER (WHERE a.key IS NOT NULL AND s.key IS NOT NULL) AS with_both
FROM (VALUES (2017), (2018), (2019), (2021), (2022), (2023), (2024)) y(year)
LEFT JOIN (SELECT DISTINCT lower(name_clean) AS key, year FROM batting_loaded WHERE name_clean IS NOT NULL) b
       ON b.year = y.year
LEFT JOIN (SELECT DISTINCT lower(name_clean) AS key, year FROM advanced_loaded WHERE name_clean IS NOT NULL) a
       ON a.key = b.key AND a.year = b.year
LEFT JOIN (SELECT DISTINCT lower(name_clean) AS key, year FROM pay_loaded
           WHERE name_clean IS NOT NULL AND salary_numeric > 0) s
       ON s.key = b.key AND s.year = b.year
GROUP BY y.year
