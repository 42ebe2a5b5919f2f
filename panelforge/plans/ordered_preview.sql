SELECT CAST(row_number() OVER (ORDER BY year, name_clean COLLATE "binary") AS INTEGER) AS rank,
       name_clean, year, team, target_salary, salary_real
FROM panel_temporal
ORDER BY year, name_clean COLLATE "binary"
LIMIT 5
