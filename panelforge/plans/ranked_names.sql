SELECT line_id, name,
       regexp_replace(replace(replace(regexp_replace(name, '^\p{Nd}+', ''), '*', ''), '#', ''),
                      '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name_clean
FROM season_advanced
