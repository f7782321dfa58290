SELECT value FROM memo_lines WHERE NOT regexp_full_match(value, '\s*')
