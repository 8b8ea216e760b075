-- Latest purchase per customer and fund up to 2026-06-26.
WITH ft AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT serial_no, trim(cust_no) AS cust_no, trim(fund_code) AS fund_code, trim(business_code) AS business_code,
           app_amt, cfm_amt, occur_date, etl_dt,
           row_number() OVER (PARTITION BY serial_no ORDER BY etl_dt) AS rn
    FROM fund_trades WHERE etl_dt <= DATE '2026-06-26' AND occur_date <= DATE '2026-06-26' AND trim(fund_code) <> '863001')
  WHERE rn = 1
),
lp AS (
  SELECT cust_no AS uid, fund_code, app_amt, cfm_amt, occur_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_no, fund_code
                                 ORDER BY etl_dt DESC, occur_date DESC, app_amt DESC, cfm_amt DESC NULLS LAST) AS rn
    FROM ft WHERE business_code IN ('120', '122') AND app_amt > 1)
  WHERE rn = 1
)
SELECT *, DATE '2026-06-26' AS init_date FROM lp
