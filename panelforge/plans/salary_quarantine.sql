SELECT line_id, name, year, salary, reason FROM pay_bad
