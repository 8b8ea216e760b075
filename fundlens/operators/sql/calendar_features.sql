-- Date helpers for each trading day of the calendar version in force at 2026-06-26.
WITH days AS (
  SELECT DISTINCT (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS d FROM trade_calendar
  WHERE etl_dt = (SELECT max(etl_dt) FROM trade_calendar WHERE etl_dt <= DATE '2026-06-26')
)
SELECT d AS day, strftime(d, '%Y%m%d') AS ymd, strftime(d, '%Y-%m-%d') AS iso,
       CAST(dayofweek(d) AS INTEGER) AS weekday,
       CAST(d - INTERVAL 7 DAY AS DATE) AS minus_7d, CAST(d - INTERVAL 14 DAY AS DATE) AS minus_14d,
       CAST(d - INTERVAL 1 MONTH AS DATE) AS minus_1m, CAST(d - INTERVAL 3 MONTH AS DATE) AS minus_3m,
       CAST(d - INTERVAL 6 MONTH AS DATE) AS minus_6m, CAST(d - INTERVAL 1 YEAR AS DATE) AS minus_1y,
       CAST(date_diff('day', d, DATE '2026-06-26') AS INTEGER) AS age_days,
       CAST(date_trunc('week', d) - INTERVAL 3 DAY AS DATE) AS prev_week_friday,
       CAST(d - INTERVAL ((dayofweek(d) + 2) % 7) DAY AS DATE) AS last_friday
FROM days WHERE d IS NOT NULL
