-- Seven-day fund-page visits per customer as of 2026-06-26.
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT click_id, trim(cust_no) AS uid, event_time, row_number() OVER (PARTITION BY click_id ORDER BY ds) AS rn
    FROM app_clicks WHERE cust_no IS NOT NULL AND event_time IS NOT NULL AND ds BETWEEN DATE '2026-06-19' AND DATE '2026-06-26'
      AND trim(category) = '基金')
  WHERE rn = 1
)
SELECT uid, count(*) AS visits_7d, max(event_time) AS last_visit FROM c GROUP BY uid
