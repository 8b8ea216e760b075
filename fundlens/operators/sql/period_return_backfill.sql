-- One-year returns at each month end July 2025 to May 2026 and at 2026-06-26.
WITH as_of_dates(a) AS (VALUES (DATE '2025-07-31'), (DATE '2025-08-31'), (DATE '2025-09-30'), (DATE '2025-10-31'), (DATE '2025-11-30'), (DATE '2025-12-31'), (DATE '2026-01-31'), (DATE '2026-02-28'), (DATE '2026-03-31'), (DATE '2026-04-30'), (DATE '2026-05-31'), (DATE '2026-06-26')
), src_pnl AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_acct) AS fund_acct, trim(sec_code) AS sec_code,
         (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS occur_date, current_position_asset, current_midway_asset, current_debt, d_begin_position, d_begin_midway_asset, d_begin_debt, d_asset_in, d_asset_out, d_profit, d_profit_rate, etl_dt
  FROM security_pnl WHERE etl_dt BETWEEN CAST(DATE '2025-07-31' - INTERVAL 1 YEAR AS DATE) AND DATE '2026-06-26'
), daily AS (
  SELECT cust_no, occur_date, etl_dt AS init_date, sum(d_begin_position) AS bp, sum(d_begin_midway_asset) AS bm,
         sum(d_begin_debt) AS bd, sum(d_asset_in) AS ain, sum(d_profit) AS profit
  FROM src_pnl WHERE occur_date IS NOT NULL GROUP BY cust_no, occur_date, etl_dt
), w AS (
  SELECT a.a, d.* FROM as_of_dates a JOIN daily d ON d.init_date BETWEEN CAST(a.a - INTERVAL 1 YEAR AS DATE) AND a.a
), firsts AS (
  SELECT a, cust_no, coalesce(bp, 0) + coalesce(bm, 0) + coalesce(bd, 0) AS base FROM (
    SELECT *, row_number() OVER (PARTITION BY a, cust_no ORDER BY init_date, occur_date) AS rk FROM w) WHERE rk = 1
), r AS (
  SELECT t.a, t.cust_no, 100.0 * CAST(coalesce(t.profit, 0) AS DOUBLE) AS num, CAST(f.base + coalesce(t.ain, 0) AS DOUBLE) AS divisor
  FROM (SELECT a, cust_no, sum(profit) AS profit, sum(ain) AS ain FROM w GROUP BY a, cust_no) t
  JOIN firsts f ON f.a = t.a AND f.cust_no = t.cust_no
)
SELECT a AS init_date, cust_no AS uid, CAST(a - INTERVAL 1 YEAR AS DATE) AS start_time, a AS end_time, '1Y' AS type,
       CASE WHEN divisor = 0 THEN 0.0 ELSE (sign(num / divisor) * floor(abs(num / divisor) * 10000 + 0.5) / 10000 + 0.0) END AS profit_ratio
FROM r
