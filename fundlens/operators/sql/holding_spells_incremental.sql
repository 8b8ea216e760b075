-- Closed stock holding spells as each of four nights sees them, every night computed from all history.
WITH nights AS (
  SELECT unnest([DATE '2026-06-22', DATE '2026-06-23', DATE '2026-06-25', DATE '2026-06-26']) AS init_date
), seen AS (
  SELECT DISTINCT n.init_date, trim(cuid) AS cuid, trim(cust_no) AS cust_no, trim(sec_code) AS sec_code,
         trim(sec_type) AS sec_type, stock_balance, cost_amount, stock_asset, occur_date, etl_dt
  FROM stock_holdings JOIN nights n ON etl_dt <= n.init_date
), ordered AS (
  SELECT *, lead(stock_balance) OVER line AS next_balance, lead(1) OVER line AS has_next,
         min(etl_dt) OVER (PARTITION BY init_date, cuid, cust_no, sec_code, stock_balance, cost_amount) AS bdate
  FROM seen WHERE stock_balance IS NOT NULL AND cost_amount IS NOT NULL
  WINDOW line AS (PARTITION BY init_date, cuid, cust_no, sec_code
                  ORDER BY etl_dt, occur_date, stock_balance, cost_amount, stock_asset NULLS FIRST)
)
SELECT init_date, cuid, cust_no AS uid, sec_code, bdate, etl_dt AS edate,
       CAST(date_diff('day', bdate, etl_dt) AS INTEGER) AS holdday
FROM ordered
WHERE (has_next IS NULL OR next_balance <> stock_balance)
  AND etl_dt >= init_date - INTERVAL 1 YEAR AND etl_dt < init_date AND bdate < etl_dt
