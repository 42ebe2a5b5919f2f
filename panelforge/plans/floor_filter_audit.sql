SELECT f.year, f.min_salary,
       count(u.name_clean) AS before_floor,
       count(u.name_clean) FILTER (WHERE u.target_salary >= f.min_salary) AS kept,
       count(u.name_clean) - count(u.name_clean) FILTER (WHERE u.target_salary >= f.min_salary) AS removed
FROM season_floors f
LEFT JOIN panel_unfloored u ON u.year = f.year
WHERE f.year IN (2017, 2018, 2019, 2021, 2022, 2023, 2024)
GROUP BY f.year, f.min_salary
