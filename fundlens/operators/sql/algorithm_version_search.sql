WITH terms(term, name_part, version) AS (
    VALUES ('匹配v2.0', '匹配', 'v2.0'), ('v2.1', '', 'v2.1'), ('valueMatch', 'valueMatch', NULL)),
matches AS (
    SELECT t.term, a.algorithm_id, a.algorithm_name, a.algorithm_vision,
           row_number() OVER (PARTITION BY t.term ORDER BY a.create_time DESC, a.algorithm_id DESC) AS position,
           count(*) OVER (PARTITION BY t.term) AS total
    FROM terms t JOIN algorithms a
      ON contains(a.algorithm_name, t.name_part)
     AND (t.version IS NULL OR a.algorithm_vision = t.version))
SELECT m.term, m.position, m.total, m.algorithm_id, m.algorithm_name, m.algorithm_vision,
       coalesce((SELECT list({'factor_id': f.factor_id, 'factor_type': f.factor_type, 'factor_name': f.factor_name,
                              'factor_table': f.factor_table, 'factor_column': f.factor_column} ORDER BY f.factor_id)
                 FROM factors f WHERE f.algorithm_id = m.algorithm_id AND f.is_del = '0'), []) AS factors
FROM matches m
WHERE m.position <= 10
