-- Ten latest visits per customer up to 2026-06-26.
WITH ck AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT click_id, trim(cust_no) AS uid, trim(category) AS category, page_name, event_time,
           row_number() OVER (PARTITION BY click_id ORDER BY ds) AS rn
    FROM app_clicks WHERE ds <= DATE '2026-06-26' AND cust_no IS NOT NULL AND event_time IS NOT NULL)
  WHERE rn = 1
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY event_time DESC, click_id DESC) AS n,
         count(*) OVER (PARTITION BY uid) AS total FROM ck
)
SELECT uid, list({'event_time': event_time, 'category': category, 'page_name': page_name} ORDER BY n) AS recent,
       any_value(total) AS total
FROM ordered WHERE n <= 10 GROUP BY uid
