-- Older risk tolerance as of 2026-06-26, grade from the latest customer label.
WITH src_pnl AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_acct) AS fund_acct, trim(sec_code) AS sec_code,
         (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS occur_date, current_position_asset, current_midway_asset, current_debt, d_begin_position, d_begin_midway_asset, d_begin_debt, d_asset_in, d_asset_out, d_profit, d_profit_rate, etl_dt
  FROM security_pnl WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26'
),
daily AS (
  SELECT cust_no, occur_date, etl_dt AS init_date, sum(d_begin_position) AS bp, sum(d_begin_midway_asset) AS bm,
         sum(d_begin_debt) AS bd, sum(d_asset_in) AS ain, sum(d_profit) AS profit
  FROM src_pnl WHERE occur_date IS NOT NULL GROUP BY cust_no, occur_date, etl_dt
),
first_row AS (
  SELECT cust_no, coalesce(bp, 0) + coalesce(bm, 0) + coalesce(bd, 0) AS base
  FROM (SELECT *, row_number() OVER (PARTITION BY cust_no ORDER BY init_date, occur_date) AS rk FROM daily)
  WHERE rk = 1
),
per_day AS (
  SELECT cust_no, occur_date, sum(profit) AS profit, sum(ain) AS ain FROM daily GROUP BY cust_no, occur_date
), cum AS (
  SELECT a.cust_no, a.occur_date, sum(b.profit) AS sum_profit, sum(b.ain) AS sum_in
  FROM per_day a JOIN per_day b ON a.cust_no = b.cust_no AND b.occur_date <= a.occur_date
  GROUP BY a.cust_no, a.occur_date
), curve AS (
  SELECT c.cust_no AS uid, c.occur_date,
         CASE WHEN CAST(b.base + coalesce(c.sum_in, 0) AS DOUBLE) = 0 THEN 0.0
              ELSE (sign(100.0 * CAST(coalesce(c.sum_profit, 0) AS DOUBLE) / CAST(b.base + coalesce(c.sum_in, 0) AS DOUBLE)) * floor(abs(100.0 * CAST(coalesce(c.sum_profit, 0) AS DOUBLE) / CAST(b.base + coalesce(c.sum_in, 0) AS DOUBLE)) * 10000 + 0.5) / 10000 + 0.0) END AS profit_ratio
  FROM cum c JOIN first_row b ON c.cust_no = b.cust_no
),
peaks AS (
  SELECT a.uid, a.occur_date, a.profit_ratio AS r, max(b.profit_ratio) AS peak
  FROM curve a JOIN curve b ON a.uid = b.uid AND b.occur_date <= a.occur_date
  GROUP BY a.uid, a.occur_date, a.profit_ratio
), dd AS (
  SELECT uid, max(CASE WHEN peak = -100 THEN 0.0 ELSE (sign((peak - r) / (1.0 + peak / 100.0)) * floor(abs((peak - r) / (1.0 + peak / 100.0)) * 10000 + 0.5) / 10000 + 0.0) END) AS max_retracement
  FROM peaks GROUP BY uid
),
info AS (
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
),
pop AS (
  SELECT uid, max_retracement AS v FROM dd
  WHERE uid IN (SELECT uid FROM seg WHERE is_stock_user = 1 OR is_fund_user = 1)
), pct AS (
  SELECT a.uid, 100.0 * (1 + (SELECT count(*) FROM pop b WHERE b.v < a.v)) / (SELECT count(*) FROM pop) AS pct
  FROM pop a
),
lrisk AS (
  SELECT p.uid, p.pct, CASE WHEN i.cust_no IS NOT NULL THEN CASE WHEN substr(i.risk_tolerance, 1, 2) = 'C1' THEN 0 WHEN i.risk_tolerance = 'C2' THEN 25 WHEN i.risk_tolerance = 'C3' THEN 50 WHEN i.risk_tolerance = 'C4' THEN 75 WHEN i.risk_tolerance = 'C5' THEN 100 ELSE 50 END END AS grade FROM pct p LEFT JOIN info i ON i.cust_no = p.uid
)
SELECT uid, grade AS risk_score, (sign(pct) * floor(abs(pct) * 100 + 0.5) / 100 + 0.0) AS max_retracement_score,
       CASE WHEN grade IS NOT NULL THEN (sign(pct / 2 + grade / 2) * floor(abs(pct / 2 + grade / 2) * 100 + 0.5) / 100 + 0.0) END AS score, DATE '2026-06-26' AS init_date FROM lrisk
