-- Types of purchased funds.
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
),
tags AS (
  SELECT DISTINCT trim(code) AS code, species_type, tag_type AS kind, tag_value, weight, init_date FROM instrument_tags
  WHERE init_date = (SELECT max(init_date) FROM instrument_tags WHERE init_date <= DATE '2026-06-26')
),
ftypes AS (
  SELECT DISTINCT trim(fund_type) AS fund_type, fund_type_name FROM fund_types
  WHERE init_date = (SELECT max(init_date) FROM fund_types WHERE init_date <= DATE '2026-06-26')
), ftdict AS (
  SELECT fund_type, CAST(row_number() OVER (ORDER BY fund_type) AS INTEGER) AS position
  FROM (SELECT DISTINCT fund_type FROM ftypes)
), fmap AS (
  SELECT t.code AS fund_code, y.fund_type
  FROM (SELECT DISTINCT code, tag_value FROM tags WHERE species_type = 'fund' AND kind = 'dfType') t
  JOIN ftypes y ON t.tag_value = y.fund_type_name
),
pft AS (
  SELECT lp.uid, lp.fund_code, m.fund_type FROM lp JOIN fmap m ON m.fund_code = lp.fund_code
)
SELECT *, DATE '2026-06-26' AS init_date FROM pft
