-- Pages of ten: live tasks newest first, live factors by id.
WITH task_hits AS (
  SELECT r.request, r.page, t.task_id AS id, t.task_name AS name,
         row_number() OVER (PARTITION BY r.request ORDER BY t.create_time DESC, t.task_id DESC) AS position
  FROM tasks t JOIN (VALUES ('all', 2), ('bond', 1), ('stock', 1)) r(request, page)
    ON CASE r.request WHEN 'all' THEN true
       WHEN 'bond' THEN contains(t.task_name, '债券') AND t.task_type = '1'
       ELSE t.client_scope = '股票客户' AND contains(t.algorithm_name, '匹配') END
  WHERE t.is_del = '0'
), factor_hits AS (
  SELECT 'factor' AS request, 1 AS page, f.factor_id AS id, f.factor_name AS name,
         row_number() OVER (ORDER BY f.factor_id) AS position
  FROM factors f WHERE f.is_del = '0'
    AND f.algorithm_id IN (SELECT algorithm_id FROM algorithms WHERE contains(algorithm_name, '匹配'))
), hits AS (
  SELECT *, count(*) OVER (PARTITION BY request) AS total FROM (FROM task_hits UNION ALL BY NAME FROM factor_hits)
)
SELECT request, CAST(position AS INTEGER) AS position, total, id, name FROM hits
WHERE position > (page - 1) * 10 AND position <= page * 10
