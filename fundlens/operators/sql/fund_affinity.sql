-- Fund preference as of 2026-06-26.
WITH fh AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_code) AS fund_code, stock_balance, stock_asset, occur_date, etl_dt
  FROM fund_holdings WHERE etl_dt BETWEEN DATE '2026-03-18' AND DATE '2026-06-26' AND occur_date BETWEEN DATE '2026-03-18' AND DATE '2026-06-26'
), fpairs AS (
  SELECT cust_no AS uid, fund_code, date_diff('day', max(occur_date), DATE '2026-06-26') AS diff,
         coalesce(sum(CASE WHEN occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26' THEN stock_asset END), 0) AS value
  FROM fh WHERE fund_code <> '863001' GROUP BY cust_no, fund_code
), fshare AS (
  SELECT p.uid, p.fund_code, p.diff,
         CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(p.value AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
  FROM fpairs p JOIN (SELECT uid, sum(value) AS total FROM fpairs GROUP BY uid) t ON t.uid = p.uid
), fa AS (
  SELECT uid, fund_code, share * (1.0 - diff / 100.0) AS score FROM fshare
)
SELECT uid, fund_code, score, DATE '2026-06-26' AS init_date FROM fa
