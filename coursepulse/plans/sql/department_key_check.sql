SELECT id, name, 'null_id' AS problem FROM departments WHERE id IS NULL
UNION ALL SELECT id, name, 'duplicate_id' FROM departments
  WHERE id IN (SELECT id FROM departments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT id, name, 'null_name' FROM departments WHERE name IS NULL
UNION ALL SELECT id, name, 'blank_name' FROM departments WHERE regexp_full_match(name, '\s*')
UNION ALL SELECT id, name, 'padded_name' FROM departments WHERE regexp_matches(name, '^\s|\s$')
