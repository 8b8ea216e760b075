-- Older stock preference as of 2026-06-26.
WITH sh AS (
  SELECT DISTINCT trim(cuid) AS cuid, trim(cust_no) AS cust_no, trim(sec_code) AS sec_code, trim(sec_type) AS sec_type,
         stock_balance, cost_amount, stock_asset, occur_date, etl_dt
  FROM stock_holdings WHERE etl_dt BETWEEN DATE '2026-03-18' AND DATE '2026-06-26' AND occur_date BETWEEN DATE '2026-03-18' AND DATE '2026-06-26'
),
lp2 AS (
  SELECT cust_no AS uid, sec_code AS stock_code, max(occur_date) AS last,
         coalesce(sum(CASE WHEN occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26' THEN stock_asset END), 0) AS value
  FROM sh WHERE sec_type IN ('66', '67') GROUP BY cust_no, sec_code
)
SELECT p.uid, p.stock_code,
       3.0 * (1.0 + CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(p.value AS DOUBLE) / CAST(t.total AS DOUBLE) END)
           * (1.0 - date_diff('day', p.last, DATE '2026-06-26') / 100.0) AS score, DATE '2026-06-26' AS init_date
FROM lp2 p JOIN (SELECT uid, sum(value) AS total FROM lp2 GROUP BY uid) t ON t.uid = p.uid
