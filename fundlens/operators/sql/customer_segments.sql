-- Customer segments as of 2026-06-26.
WITH info AS (
  SELECT * EXCLUDE (rn), (CASE WHEN length(trim(CAST(open_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(open_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS od FROM (
    SELECT trim(cust_no) AS cust_no, * EXCLUDE (cust_no),
           row_number() OVER (PARTITION BY trim(cust_no) ORDER BY etl_dt DESC) AS rn
    FROM cust_info WHERE etl_dt <= DATE '2026-06-26')
  WHERE rn = 1
),
act AS (
  SELECT DISTINCT trim(cust_no) AS uid FROM stock_holdings WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26'
),
fund_ev AS (
  SELECT trim(cust_no) AS uid, max(CASE WHEN etl_dt >= DATE '2025-12-26' THEN 1 ELSE 0 END) AS recent
  FROM fund_holdings WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26' AND trim(fund_code) <> '863001' AND stock_asset > 10
  GROUP BY 1
), seg_keys AS (
  SELECT uid FROM fund_ev UNION SELECT uid FROM act UNION SELECT cust_no FROM info
), seg0 AS (
  SELECT k.uid,
         CASE WHEN f.recent = 1 THEN 1 WHEN f.uid IS NOT NULL THEN 2 ELSE 0 END AS is_fund_user,
         CASE WHEN a.uid IS NOT NULL AND i.cust_status = '0' AND i.is_org = '0' AND i.od <= DATE '2026-05-26' THEN 1 ELSE 0 END AS is_stock_user,
         CASE WHEN i.cust_status = '0' AND i.is_org = '0' AND trim(i.close_date) = '' AND i.od > DATE '2026-05-26' THEN 1 ELSE 0 END AS is_new_user,
         coalesce(i.cust_status = '0' AND i.is_org = '0' AND trim(i.close_date) = '', false) AS open_active
  FROM seg_keys k LEFT JOIN fund_ev f ON f.uid = k.uid LEFT JOIN act a ON a.uid = k.uid
  LEFT JOIN info i ON i.cust_no = k.uid
), seg AS (
  SELECT uid, is_fund_user, is_stock_user, is_new_user FROM seg0
  WHERE is_fund_user <> 0 OR is_stock_user <> 0 OR is_new_user <> 0 OR open_active
)
SELECT *, DATE '2026-06-26' AS init_date FROM seg
