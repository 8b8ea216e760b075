-- The first ten online algorithms, live factors and live tasks that belong to 匹配 (matching).
WITH named AS (
  SELECT * FROM algorithms WHERE contains(algorithm_name, '匹配')
), hits AS (
  SELECT 'algorithms' AS catalog, algorithm_id AS id, algorithm_name AS name,
         row_number() OVER (ORDER BY create_time DESC, algorithm_id DESC) AS position
  FROM named WHERE algorithm_state = '0'
  UNION ALL
  SELECT 'factors', factor_id, factor_name, row_number() OVER (ORDER BY factor_id)
  FROM factors WHERE is_del = '0' AND algorithm_id IN (SELECT algorithm_id FROM named)
  UNION ALL
  SELECT 'tasks', task_id, task_name, row_number() OVER (ORDER BY create_time DESC, task_id DESC)
  FROM tasks WHERE is_del = '0' AND contains(algorithm_name, '匹配')
)
SELECT catalog, CAST(position AS INTEGER) AS position, count(*) OVER (PARTITION BY catalog) AS total, id, name
FROM hits QUALIFY position <= 10
