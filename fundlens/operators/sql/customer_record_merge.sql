-- Current customer records folded from the versions loaded up to 2026-06-26.
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(cust_no) AS cust_no, * EXCLUDE (cust_no),
           row_number() OVER (PARTITION BY trim(cust_no), etl_dt) AS rn
    FROM cust_info WHERE etl_dt <= DATE '2026-06-26')
  WHERE rn = 1
)
SELECT cust_no, arg_max(cust_status, etl_dt) FILTER (WHERE cust_status IS NOT NULL AND trim(cust_status) <> '') AS cust_status, arg_max(is_org, etl_dt) FILTER (WHERE is_org IS NOT NULL AND trim(is_org) <> '') AS is_org, arg_max(open_date, etl_dt) FILTER (WHERE open_date IS NOT NULL AND trim(open_date) <> '') AS open_date, arg_max(close_date, etl_dt) FILTER (WHERE close_date IS NOT NULL) AS close_date, arg_max(education_level, etl_dt) FILTER (WHERE education_level IS NOT NULL AND trim(education_level) <> '') AS education_level, arg_max(profession, etl_dt) FILTER (WHERE profession IS NOT NULL AND trim(profession) <> '') AS profession, arg_max(risk_tolerance, etl_dt) FILTER (WHERE risk_tolerance IS NOT NULL AND trim(risk_tolerance) <> '') AS risk_tolerance, arg_max(gender, etl_dt) FILTER (WHERE gender IS NOT NULL AND trim(gender) <> '') AS gender, arg_max(age, etl_dt) FILTER (WHERE age IS NOT NULL) AS age, arg_max(max_net_asset, etl_dt) FILTER (WHERE max_net_asset IS NOT NULL) AS max_net_asset, max(etl_dt) AS etl_dt, CAST(count(DISTINCT etl_dt) AS INTEGER) AS versions
FROM v GROUP BY cust_no
