-- Scorecard behaviour features as of 2026-06-26.
WITH ft AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT serial_no, trim(cust_no) AS cust_no, trim(fund_code) AS fund_code, trim(business_code) AS business_code,
           app_amt, cfm_amt, occur_date, etl_dt,
           row_number() OVER (PARTITION BY serial_no ORDER BY etl_dt) AS rn
    FROM fund_trades WHERE etl_dt <= DATE '2026-06-26' AND occur_date <= DATE '2026-06-26' AND trim(fund_code) <> '863001')
  WHERE rn = 1
),
tr AS (
  SELECT cust_no AS uid,
         sum(CASE WHEN business_code = '122' AND app_amt > 10 THEN 1 ELSE 0 END) AS c122,
         sum(CASE WHEN business_code = '120' AND app_amt > 10 THEN 1 ELSE 0 END) AS c120,
         max(CASE WHEN business_code = '122' THEN 1 ELSE 0 END) AS a122,
         sum(CASE WHEN business_code = '120' AND app_amt > 10 AND occur_date BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' AND etl_dt BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' THEN 1 ELSE 0 END) AS c120_3m,
         sum(CASE WHEN business_code = '120' AND app_amt > 10 AND occur_date BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' AND etl_dt BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' THEN app_amt END) AS amt120_3m,
         sum(CASE WHEN business_code = '122' AND app_amt > 10 AND occur_date BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' AND etl_dt BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' THEN 1 ELSE 0 END) AS c122_3m,
         sum(CASE WHEN business_code = '122' AND app_amt > 10 AND occur_date BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' AND etl_dt BETWEEN DATE '2026-03-26' AND DATE '2026-06-26' THEN app_amt END) AS amt122_3m,
         max(CASE WHEN business_code IN ('124', '142') AND occur_date BETWEEN DATE '2026-06-12' AND DATE '2026-06-26' AND etl_dt BETWEEN DATE '2026-06-12' AND DATE '2026-06-26' THEN 1 END) AS redeem
  FROM ft GROUP BY cust_no
), btr AS (
  SELECT uid, sum(occur_bal) AS dep FROM (
    SELECT trf_no, trim(cust_no) AS uid, occur_bal, row_number() OVER (PARTITION BY trf_no ORDER BY etl_dt) AS rn
    FROM bank_transfers
    WHERE trim(request_type) = '01' AND trim(return_info) = '交易成功'
      AND (CASE WHEN length(trim(CAST(request_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(request_date AS VARCHAR)), '%Y%m%d') AS DATE) END) BETWEEN DATE '2026-06-19' AND DATE '2026-06-26' AND etl_dt BETWEEN DATE '2026-06-19' AND DATE '2026-06-26')
  WHERE rn = 1 GROUP BY uid
), clk AS (
  SELECT uid, count(event_time) AS visits FROM (
    SELECT click_id, trim(cust_no) AS uid, event_time, row_number() OVER (PARTITION BY click_id ORDER BY ds) AS rn
    FROM app_clicks
    WHERE cust_no IS NOT NULL AND ds BETWEEN DATE '2026-06-19' AND DATE '2026-06-26' AND trim(category) = '基金')
  WHERE rn = 1 GROUP BY uid
), bf AS (
  SELECT k.uid,
         CASE WHEN t.c122 > 0 THEN t.c122 END AS n122_ever, CASE WHEN t.c120 > 0 THEN t.c120 END AS n120_ever,
         t.a122 AS any122, CASE WHEN t.c120_3m > 0 THEN t.c120_3m END AS n120_3m,
         CAST(t.amt120_3m AS DECIMAL(18,2)) AS amt120_3m, CASE WHEN t.c122_3m > 0 THEN t.c122_3m END AS n122_3m,
         CAST(t.amt122_3m AS DECIMAL(18,2)) AS amt122_3m, t.redeem AS redeem_14d,
         CAST(b.dep AS DECIMAL(18,2)) AS deposits_7d, c.visits AS visits_7d,
         t.uid IS NOT NULL AS has_t, b.uid IS NOT NULL AS has_b, c.uid IS NOT NULL AS has_c
  FROM (SELECT uid FROM tr UNION SELECT uid FROM btr UNION SELECT uid FROM clk) k
  LEFT JOIN tr t ON t.uid = k.uid LEFT JOIN btr b ON b.uid = k.uid LEFT JOIN clk c ON c.uid = k.uid
)
SELECT * EXCLUDE (has_t, has_b, has_c) FROM bf
