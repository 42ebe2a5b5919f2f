SELECT bk.name_clean, bk.year, sk.line_id AS salary_line_id, sk.name AS salary_name
FROM (SELECT DISTINCT name_clean, lower(name_clean) AS key, year
      FROM batting_loaded WHERE name_clean IS NOT NULL) bk
JOIN (SELECT line_id, name, lower(name_clean) AS key, year
      FROM pay_loaded WHERE name_clean IS NOT NULL) sk
  ON strip_accents(bk.key) = strip_accents(sk.key) AND bk.year = sk.year
WHERE NOT EXISTS (SELECT 1 FROM pay_loaded s2
                  WHERE s2.name_clean IS NOT NULL AND lower(s2.name_clean) = bk.key AND s2.year = bk.year)
