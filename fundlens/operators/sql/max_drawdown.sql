-- Maximum drawdown of the one-year return curve as of 2026-06-26, peak by self-join.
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
), per_day AS (
  SELECT cust_no, occur_date, sum(profit) AS profit, sum(ain) AS ain FROM daily GROUP BY cust_no, occur_date
), cum AS (
  SELECT a.cust_no, a.occur_date, sum(b.profit) AS sum_profit, sum(b.ain) AS sum_in
  FROM per_day a JOIN per_day b ON a.cust_no = b.cust_no AND b.occur_date <= a.occur_date
  GROUP BY a.cust_no, a.occur_date
), r AS (
  SELECT c.cust_no, c.occur_date, c.sum_profit,
         100.0 * CAST(coalesce(c.sum_profit, 0) AS DOUBLE) AS num,
         CAST(b.base + coalesce(c.sum_in, 0) AS DOUBLE) AS divisor
  FROM cum c JOIN base b ON c.cust_no = b.cust_no
), curve AS (
SELECT cust_no AS uid, occur_date,
       CASE WHEN divisor = 0 THEN 0.0
            ELSE sign(num / divisor) * floor(abs(num / divisor) * 10000 + 0.5) / 10000 + 0.0 END
         AS profit_ratio
FROM r
), peaks AS (
  SELECT a.uid, a.occur_date, a.profit_ratio AS r, max(b.profit_ratio) AS peak
  FROM curve a JOIN curve b ON a.uid = b.uid AND b.occur_date <= a.occur_date
  GROUP BY a.uid, a.occur_date, a.profit_ratio
), dd AS (
  SELECT uid, CASE WHEN peak = -100 THEN 0.0
                   ELSE sign((peak - r) / (1.0 + peak / 100.0))
                        * floor(abs((peak - r) / (1.0 + peak / 100.0)) * 10000 + 0.5) / 10000 + 0.0 END AS d
  FROM peaks
)
SELECT uid, DATE '2025-06-26' AS start_time, DATE '2026-06-26' AS end_time, '1Y' AS type,
       max(d) AS max_retracement, DATE '2026-06-26' AS init_date
FROM dd GROUP BY uid
