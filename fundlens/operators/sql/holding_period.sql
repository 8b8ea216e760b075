-- Mean holding period per account as of 2026-06-26.
WITH shall AS (
  SELECT DISTINCT trim(cuid) AS cuid, trim(cust_no) AS cust_no, trim(sec_code) AS sec_code, trim(sec_type) AS sec_type,
         stock_balance, cost_amount, stock_asset, occur_date, etl_dt
  FROM stock_holdings WHERE etl_dt <= DATE '2026-06-26'
), shk AS (
  SELECT *, row_number() OVER (PARTITION BY cuid, cust_no, sec_code
                               ORDER BY etl_dt, occur_date, stock_balance, cost_amount, stock_asset) AS rk
  FROM shall WHERE stock_balance IS NOT NULL AND cost_amount IS NOT NULL
), lots AS (
  SELECT cuid, cust_no, sec_code, stock_balance, cost_amount, min(etl_dt) AS bdate
  FROM shk GROUP BY cuid, cust_no, sec_code, stock_balance, cost_amount
), spells AS (
  SELECT a.cuid, a.cust_no AS uid, a.sec_code, l.bdate, a.etl_dt AS edate,
         CAST(date_diff('day', l.bdate, a.etl_dt) AS INTEGER) AS holdday
  FROM shk a
  LEFT JOIN shk b ON b.cuid = a.cuid AND b.cust_no = a.cust_no AND b.sec_code = a.sec_code AND b.rk = a.rk + 1
  JOIN lots l ON l.cuid = a.cuid AND l.cust_no = a.cust_no AND l.sec_code = a.sec_code
             AND l.stock_balance = a.stock_balance AND l.cost_amount = a.cost_amount
  WHERE (b.rk IS NULL OR b.stock_balance <> a.stock_balance)
    AND a.etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26' AND l.bdate < a.etl_dt AND a.etl_dt <> DATE '2026-06-26'
),
hp AS (
  SELECT cuid, uid, avg(holdday) AS mean_days FROM spells GROUP BY cuid, uid
)
SELECT cuid, uid, DATE '2025-06-26' AS start_time, DATE '2026-06-26' AS end_time, '1Y' AS type,
       (sign(mean_days) * floor(abs(mean_days) * 100 + 0.5) / 100 + 0.0) AS holdday_avg,
       CAST(CASE WHEN mean_days <= 90 THEN 0 WHEN mean_days < 270 THEN 1 ELSE 2 END AS INTEGER) AS hold_stock,
       DATE '2026-06-26' AS init_date FROM hp
