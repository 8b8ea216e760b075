WITH live AS (
    SELECT task_id, recom_num_up, series_code,
           list_filter(list_transform(string_split(coalesce(client_scope, ''), '|'), lambda x: trim(x)), lambda x: x <> '') AS scope,
           list_transform(string_split(coalesce(reject_client, ''), '|'), lambda x: trim(x)) AS rejected
    FROM tasks
    WHERE is_del = '0' AND init_date <= DATE '2026-06-26'
      AND (task_sdate IS NULL OR task_sdate <= DATE '2026-06-26')
      AND (task_edate IS NULL OR task_edate >= DATE '2026-06-26')),
audience AS (
    SELECT l.*, s.uid
    FROM live l JOIN ({{customer_segments}}) s
      ON (len(l.scope) = 0
          OR (list_contains(l.scope, '基金客户') AND s.is_fund_user IN (1, 2))
          OR (list_contains(l.scope, '股票客户') AND s.is_stock_user = 1)
          OR (list_contains(l.scope, '新客户') AND s.is_new_user = 1))
     AND NOT list_contains(l.rejected, s.uid)),
tags AS (
    SELECT DISTINCT trim(code) AS fund_code, tag_type, tag_value, weight
    FROM instrument_tags
    WHERE species_type = 'fund' AND trim(code) <> '863001'
      AND init_date = (SELECT max(init_date) FROM instrument_tags WHERE init_date <= DATE '2026-06-26')),
kinds AS (
    SELECT DISTINCT t.fund_code, trim(y.fund_type) AS fund_type
    FROM tags t JOIN fund_types y ON t.tag_type = 'dfType' AND y.fund_type_name = t.tag_value
    WHERE y.init_date = (SELECT max(init_date) FROM fund_types WHERE init_date <= DATE '2026-06-26')),
seen AS (
    SELECT uid, fund_code FROM ({{latest_purchases}})
    UNION
    SELECT trim(cust_no), trim(fund_code) FROM fund_holdings
    WHERE etl_dt = DATE '2026-06-26' AND stock_balance > 10),
scored AS (
    SELECT a.uid, t.fund_code, CAST(round(sum(CAST(coalesce(a.score * CAST(t.weight AS DOUBLE), 0) AS DECIMAL(28,12))), 6) AS DOUBLE) AS score
    FROM ({{tag_affinity}}) a
    JOIN tags t ON a.tag_type = coalesce(t.tag_value || '#' || t.tag_type, t.tag_type)
    GROUP BY a.uid, t.fund_code),
ranked AS (
    SELECT u.task_id, u.uid, s.fund_code, s.score, u.recom_num_up,
           row_number() OVER (PARTITION BY u.task_id, u.uid ORDER BY s.score DESC, s.fund_code) AS rank
    FROM audience u JOIN scored s ON s.uid = u.uid
    WHERE s.score > 0
      AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.uid = s.uid AND x.fund_code = s.fund_code)
      AND (u.series_code IS NULL
           OR EXISTS (SELECT 1 FROM kinds k WHERE k.fund_code = s.fund_code AND k.fund_type = CAST(u.series_code AS VARCHAR))))
SELECT task_id, uid, fund_code, rank, score FROM ranked WHERE rank <= recom_num_up
