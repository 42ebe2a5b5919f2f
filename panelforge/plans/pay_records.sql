SELECT line_id, year, source_file, loaded_at, name, name_clean, salary, salary_numeric, team
FROM pay_loaded
