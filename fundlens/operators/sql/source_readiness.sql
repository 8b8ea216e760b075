-- Readiness of the required source columns for a run as of 2026-06-26.
SELECT table_name, column_name, present, non_null, present AND non_null > 0 AS ready FROM (
  SELECT 'security_pnl' AS table_name, 'd_profit' AS column_name, true AS present, count(d_profit) AS non_null FROM security_pnl WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'security_pnl' AS table_name, 'd_begin_position' AS column_name, true AS present, count(d_begin_position) AS non_null FROM security_pnl WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'security_pnl' AS table_name, 'd_asset_in' AS column_name, true AS present, count(d_asset_in) AS non_null FROM security_pnl WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'cust_assets' AS table_name, 'asset_jz' AS column_name, true AS present, count(asset_jz) AS non_null FROM cust_assets WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'cust_assets' AS table_name, 'stk_gp_jz' AS column_name, true AS present, count(stk_gp_jz) AS non_null FROM cust_assets WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'fund_holdings' AS table_name, 'stock_asset' AS column_name, true AS present, count(stock_asset) AS non_null FROM fund_holdings WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'stock_holdings' AS table_name, 'stock_balance' AS column_name, true AS present, count(stock_balance) AS non_null FROM stock_holdings WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'fund_trades' AS table_name, 'app_amt' AS column_name, true AS present, count(app_amt) AS non_null FROM fund_trades WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'bank_transfers' AS table_name, 'occur_bal' AS column_name, true AS present, count(occur_bal) AS non_null FROM bank_transfers WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'app_clicks', 'event_time', true, count(event_time) FROM app_clicks WHERE ds <= DATE '2026-06-26'
  UNION ALL SELECT 'cust_info' AS table_name, 'risk_tolerance' AS column_name, true AS present, count(risk_tolerance) AS non_null FROM cust_info WHERE etl_dt <= DATE '2026-06-26'
  UNION ALL SELECT 'cust_info', 'evaluate_value', false, CAST(0 AS BIGINT)
  UNION ALL SELECT 'instrument_tags', 'weight', true, count(weight) FROM instrument_tags WHERE init_date = (SELECT max(init_date) FROM instrument_tags WHERE init_date <= DATE '2026-06-26')
  UNION ALL SELECT 'index_returns', 'chg_1y', true, count(chg_1y) FROM index_returns WHERE init_date = (SELECT max(init_date) FROM index_returns WHERE init_date <= DATE '2026-06-26')
  UNION ALL SELECT 'trade_calendar', 'occur_date', true, count(occur_date) FROM trade_calendar WHERE etl_dt = (SELECT max(etl_dt) FROM trade_calendar WHERE etl_dt <= DATE '2026-06-26')
)
