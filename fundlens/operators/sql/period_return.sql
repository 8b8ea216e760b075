-- One-year return per customer as of 2026-06-26, base from the first row by (init_date, occur_date).
WITH src AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_acct) AS fund_acct, trim(sec_code) AS sec_code,
         CASE WHEN length(CAST(occur_date AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(occur_date AS VARCHAR), '%Y%m%d') AS DATE) END AS occur_date,
         current_position_asset, current_midway_asset, current_debt, d_begin_position,
         d_begin_midway_asset, d_begin_debt, d_asset_in, d_asset_out, d_profit, d_profit_rate, etl_dt
  FROM security_pnl
  WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26'
), daily AS (
  SELECT cust_no, occur_date, etl_dt AS init_date,
         sum(d_begin_position) AS bp, sum(d_begin_midway_asset) AS bm, sum(d_begin_debt) AS bd,
         sum(d_asset_in) AS ain, sum(d_profit) AS profit
  FROM src WHERE occur_date IS NOT NULL GROUP BY cust_no, occur_date, etl_dt
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY cust_no ORDER BY init_date, occur_date) AS rk FROM daily
), base AS (
  SELECT cust_no, coalesce(bp, 0) + coalesce(bm, 0) + coalesce(bd, 0) AS base FROM ranked WHERE rk = 1
), tot AS (
  SELECT cust_no, sum(profit) AS profit, sum(ain) AS ain FROM daily GROUP BY cust_no
), r AS (
  SELECT t.cust_no, 100.0 * CAST(coalesce(t.profit, 0) AS DOUBLE) AS num,
         CAST(b.base + coalesce(t.ain, 0) AS DOUBLE) AS divisor
  FROM tot t JOIN base b ON t.cust_no = b.cust_no
)
SELECT cust_no AS uid, DATE '2025-06-26' AS start_time, DATE '2026-06-26' AS end_time, '1Y' AS type,
       CASE WHEN divisor = 0 THEN 0.0
            ELSE sign(num / divisor) * floor(abs(num / divisor) * 10000 + 0.5) / 10000 + 0.0 END
         AS profit_ratio,
       DATE '2026-06-26' AS init_date
FROM r
