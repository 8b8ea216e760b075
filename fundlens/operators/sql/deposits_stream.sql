-- Seven-day successful deposits per customer as of 2026-06-26.
WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trf_no, trim(cust_no) AS uid, occur_bal, row_number() OVER (PARTITION BY trf_no ORDER BY etl_dt) AS rn
    FROM bank_transfers
    WHERE trim(request_type) = '01' AND trim(return_info) = '交易成功'
      AND (CASE WHEN length(trim(CAST(request_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(request_date AS VARCHAR)), '%Y%m%d') AS DATE) END) BETWEEN DATE '2026-06-19' AND DATE '2026-06-26' AND etl_dt BETWEEN DATE '2026-06-19' AND DATE '2026-06-26')
  WHERE rn = 1
)
SELECT uid, CAST(sum(occur_bal) AS DECIMAL(18,2)) AS deposits_7d, count(*) AS transfers FROM t GROUP BY uid
