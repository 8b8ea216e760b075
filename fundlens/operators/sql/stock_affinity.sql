-- Stock preference as of 2026-06-26.
WITH sh AS (
  SELECT DISTINCT trim(cuid) AS cuid, trim(cust_no) AS cust_no, trim(sec_code) AS sec_code, trim(sec_type) AS sec_type,
         stock_balance, cost_amount, stock_asset, occur_date, etl_dt
  FROM stock_holdings WHERE etl_dt BETWEEN DATE '2026-03-18' AND DATE '2026-06-26' AND occur_date BETWEEN DATE '2026-03-18' AND DATE '2026-06-26'
),
spairs AS (
  SELECT cust_no AS uid, sec_code AS stock_code,
         max(CASE WHEN sec_type IN ('66', '67') AND occur_date > DATE '2026-03-18' THEN occur_date END) AS last,
         coalesce(sum(CASE WHEN occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26' THEN stock_asset END), 0) AS value
  FROM sh GROUP BY cust_no, sec_code
), cad AS (
  SELECT uid, sum(coalesce(asset_jz, 0) + coalesce(asset_rz, 0)) AS asset
  FROM (SELECT DISTINCT trim(cust_no) AS uid, * EXCLUDE (cust_no) FROM cust_assets
        WHERE occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26') GROUP BY uid
), sa AS (
  SELECT p.uid, p.stock_code,
         3.0 * (1.0 + CASE WHEN c.asset = 0 THEN 0.0 ELSE CAST(p.value AS DOUBLE) / CAST(c.asset AS DOUBLE) END)
             * (1.0 - date_diff('day', p.last, DATE '2026-06-26') / 100.0) AS score
  FROM spairs p LEFT JOIN cad c ON c.uid = p.uid WHERE p.last IS NOT NULL
)
SELECT uid, stock_code, score, DATE '2026-06-26' AS init_date FROM sa
