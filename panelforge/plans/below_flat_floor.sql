SELECT name_clean, year, team, target_salary, pa FROM panel_unfloored WHERE target_salary < 740000
