-- Trading week bounds of the calendar version in force at 2026-06-26.
WITH cab AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, * EXCLUDE (cust_no) FROM cust_assets WHERE etl_dt BETWEEN DATE '2026-06-01' AND DATE '2026-06-26'
), dpos AS (
  SELECT cust_no, CAST(date_trunc('week', occur_date) AS DATE) AS wk, asset_jz + asset_rz AS asset,
         stk_gp_jz + stk_gz_jz + stk_hgt + stk_sgt + stk_rz + amend_amt AS stock
  FROM cab
), dpos2 AS (
  SELECT cust_no, wk, asset,
         CASE WHEN asset IS NULL OR asset = 0 THEN 0.0
              WHEN stock IS NOT NULL THEN (sign(100.0 * CAST(stock AS DOUBLE) / CAST(asset AS DOUBLE)) * floor(abs(100.0 * CAST(stock AS DOUBLE) / CAST(asset AS DOUBLE)) * 100 + 0.5) / 100 + 0.0) END AS pos
  FROM dpos
), cal AS (
  SELECT DISTINCT (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS day FROM trade_calendar
  WHERE etl_dt = (SELECT max(etl_dt) FROM trade_calendar WHERE etl_dt <= DATE '2026-06-26')
), bounds AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, min(day) AS start_time, max(day) AS end_time,
         CAST(count(DISTINCT day) AS INTEGER) AS trading_days
  FROM cal WHERE day IS NOT NULL GROUP BY 1
), wkagg AS (
  SELECT cust_no, wk,
         sum(CASE WHEN asset IS NOT NULL AND pos IS NOT NULL THEN CAST(asset AS DOUBLE) * pos END) AS num,
         sum(CASE WHEN asset IS NOT NULL THEN CAST(asset AS DOUBLE) END) AS den,
         max(pos) AS mx, min(pos) AS mn
  FROM dpos2 GROUP BY cust_no, wk
), wkp AS (
  SELECT a.cust_no AS uid, b.start_time, b.end_time, '1W' AS type,
         CASE WHEN den IS NULL OR den = 0 THEN 0.0 ELSE (sign(num / den) * floor(abs(num / den) * 10000 + 0.5) / 10000 + 0.0) END AS stock_position,
         mx AS max_stk_position, mn AS min_stk_position, b.end_time AS init_date
  FROM wkagg a LEFT JOIN bounds b ON b.week_start = a.wk
)
SELECT week_start, start_time, end_time, trading_days FROM bounds
