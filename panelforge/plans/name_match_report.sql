SELECT y.year,
       count(b.key) AS batting_keys,
       count(b.key) FILTER (WHERE e.key IS NOT NULL) AS exact_matches,
       count(b.key) FILTER (WHERE e.key IS NULL AND f.salary_keys IS NOT NULL) AS folded_only_matches,
       count(b.key) FILTER (WHERE e.key IS NULL AND f.salary_keys IS NULL) AS unmatched,
       count(b.key) FILTER (WHERE f.salary_keys >= 2) AS ambiguous_folded,
       CAST(count(b.key) FILTER (WHERE e.key IS NOT NULL) AS DOUBLE) / NULLIF(count(b.key), 0) AS exact_rate,
       CAST(count(b.key) FILTER (WHERE f.salary_keys IS NOT NULL OR e.key IS NOT NULL) AS DOUBLE)
           / NULLIF(count(b.key), 0) AS folded_rate
FROM (VALUES (2017), (2018), (2019), (2021), (2022), (2023), (2024)) y(year)
LEFT JOIN (SELECT DISTINCT lower(name_clean) AS key, year FROM batting_loaded WHERE name_clean IS NOT NULL) b
       ON b.year = y.year
LEFT JOIN (SELECT DISTINCT lower(name_clean) AS key, year FROM pay_loaded
           WHERE name_clean IS NOT NULL AND salary_numeric > 0) e
       ON e.key = b.key AND e.year = b.year
LEFT JOIN (SELECT strip_accents(key) AS folded, year, count(*) AS salary_keys
           FROM (SELECT DISTINCT lower(name_clean) AS key, year FROM pay_loaded
                 WHERE name_clean IS NOT NULL AND salary_numeric > 0)
           GROUP BY 1, 2) f
       ON f.folded = strip_accents(b.key) AND f.year = b.year
GROUP BY y.year
