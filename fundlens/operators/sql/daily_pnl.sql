-- Daily profit roll-up per customer, business day and load date, as of 2026-06-26.
WITH src AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_acct) AS fund_acct, trim(sec_code) AS sec_code,
         CASE WHEN length(CAST(occur_date AS VARCHAR)) = 8
              THEN CAST(try_strptime(CAST(occur_date AS VARCHAR), '%Y%m%d') AS DATE) END AS occur_date,
         current_position_asset, current_midway_asset, current_debt, d_begin_position,
         d_begin_midway_asset, d_begin_debt, d_asset_in, d_asset_out, d_profit, d_profit_rate, etl_dt
  FROM security_pnl
  WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26'
), sums AS (
  SELECT cust_no, occur_date, etl_dt,
         CAST(sum(current_position_asset) AS DECIMAL(18,2)) AS current_position_asset,
         CAST(sum(current_midway_asset) AS DECIMAL(18,2)) AS current_midway_asset,
         CAST(sum(current_debt) AS DECIMAL(18,2)) AS current_debt,
         CAST(sum(d_begin_position) AS DECIMAL(18,2)) AS d_begin_position,
         CAST(sum(d_begin_midway_asset) AS DECIMAL(18,2)) AS d_begin_midway_asset,
         CAST(sum(d_begin_debt) AS DECIMAL(18,2)) AS d_begin_debt,
         CAST(sum(d_asset_in) AS DECIMAL(18,2)) AS d_asset_in,
         CAST(sum(d_asset_out) AS DECIMAL(18,2)) AS d_asset_out,
         CAST(sum(d_profit) AS DECIMAL(18,2)) AS d_profit
  FROM src WHERE occur_date IS NOT NULL
  GROUP BY cust_no, occur_date, etl_dt
), rated AS (
  SELECT *, CAST(coalesce(d_begin_position, 0) + coalesce(d_begin_midway_asset, 0)
               + coalesce(d_begin_debt, 0) + coalesce(d_asset_in, 0) AS DOUBLE) AS divisor,
         100.0 * CAST(coalesce(d_profit, 0) AS DOUBLE) AS num
  FROM sums
)
SELECT cust_no, occur_date, current_position_asset, current_midway_asset, current_debt,
       d_begin_position, d_begin_midway_asset, d_begin_debt, d_asset_in, d_asset_out, d_profit,
       CASE WHEN divisor = 0 THEN 0.0
            ELSE sign(num / divisor) * floor(abs(num / divisor) * 10000 + 0.5) / 10000 + 0.0 END
         AS d_profit_rate,
       etl_dt AS init_date
FROM rated
