-- Typed security P&L: trimmed ids, real business dates, each distinct row once.
SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_acct) AS fund_acct, trim(sec_code) AS sec_code,
       (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS occur_date, current_position_asset, current_midway_asset, current_debt, d_begin_position, d_begin_midway_asset, d_begin_debt, d_asset_in, d_asset_out, d_profit, d_profit_rate, etl_dt
FROM security_pnl WHERE (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) IS NOT NULL
