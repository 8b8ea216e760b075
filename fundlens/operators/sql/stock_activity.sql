-- Customers holding stock in the year up to 2026-06-26.
WITH act AS (
  SELECT DISTINCT trim(cust_no) AS uid FROM stock_holdings WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26'
)
SELECT uid, 1 AS has_trade FROM act
