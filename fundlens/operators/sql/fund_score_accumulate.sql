-- Fund scores folded from the order log.
WITH ops AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(cust_no) AS k, trim(fund_code) AS m, occur_date, serial_no, trim(business_code) AS code, app_amt, cfm_amt,
           row_number() OVER (PARTITION BY serial_no ORDER BY etl_dt) AS rn
    FROM fund_trades WHERE etl_dt <= DATE '2026-06-26')
  WHERE rn = 1 AND code IN ('120', '122', '124', '142')
), last_set AS (
  SELECT k, m, max((occur_date, serial_no)) AS pos FROM ops WHERE code = '120' GROUP BY k, m
)
SELECT o.k AS key, o.m AS member,
       coalesce(max(CASE WHEN o.code = '120' AND (o.occur_date, o.serial_no) = l.pos THEN CAST(coalesce(o.app_amt, 0) AS DOUBLE) END), 0.0)
       + coalesce(sum(CASE WHEN o.code <> '120' AND (l.pos IS NULL OR (o.occur_date, o.serial_no) > l.pos)
                           THEN CASE WHEN o.code = '122' THEN CAST(coalesce(o.app_amt, 0) AS DOUBLE)
                                     ELSE -CAST(coalesce(o.cfm_amt, 0) AS DOUBLE) END END), 0.0) AS score
FROM ops o LEFT JOIN last_set l ON l.k = o.k AND l.m = o.m GROUP BY o.k, o.m
