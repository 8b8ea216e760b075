-- Wide factor row per customer as of 2026-06-26.
WITH src_pnl AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_acct) AS fund_acct, trim(sec_code) AS sec_code,
         (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS occur_date, current_position_asset, current_midway_asset, current_debt, d_begin_position, d_begin_midway_asset, d_begin_debt, d_asset_in, d_asset_out, d_profit, d_profit_rate, etl_dt
  FROM security_pnl WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26'
),
daily AS (
  SELECT cust_no, occur_date, etl_dt AS init_date, sum(d_begin_position) AS bp, sum(d_begin_midway_asset) AS bm,
         sum(d_begin_debt) AS bd, sum(d_asset_in) AS ain, sum(d_profit) AS profit
  FROM src_pnl WHERE occur_date IS NOT NULL GROUP BY cust_no, occur_date, etl_dt
),
first_row AS (
  SELECT cust_no, coalesce(bp, 0) + coalesce(bm, 0) + coalesce(bd, 0) AS base
  FROM (SELECT *, row_number() OVER (PARTITION BY cust_no ORDER BY init_date, occur_date) AS rk FROM daily)
  WHERE rk = 1
),
per_day AS (
  SELECT cust_no, occur_date, sum(profit) AS profit, sum(ain) AS ain FROM daily GROUP BY cust_no, occur_date
), cum AS (
  SELECT a.cust_no, a.occur_date, sum(b.profit) AS sum_profit, sum(b.ain) AS sum_in
  FROM per_day a JOIN per_day b ON a.cust_no = b.cust_no AND b.occur_date <= a.occur_date
  GROUP BY a.cust_no, a.occur_date
), curve AS (
  SELECT c.cust_no AS uid, c.occur_date,
         CASE WHEN CAST(b.base + coalesce(c.sum_in, 0) AS DOUBLE) = 0 THEN 0.0
              ELSE (sign(100.0 * CAST(coalesce(c.sum_profit, 0) AS DOUBLE) / CAST(b.base + coalesce(c.sum_in, 0) AS DOUBLE)) * floor(abs(100.0 * CAST(coalesce(c.sum_profit, 0) AS DOUBLE) / CAST(b.base + coalesce(c.sum_in, 0) AS DOUBLE)) * 10000 + 0.5) / 10000 + 0.0) END AS profit_ratio
  FROM cum c JOIN first_row b ON c.cust_no = b.cust_no
),
peaks AS (
  SELECT a.uid, a.occur_date, a.profit_ratio AS r, max(b.profit_ratio) AS peak
  FROM curve a JOIN curve b ON a.uid = b.uid AND b.occur_date <= a.occur_date
  GROUP BY a.uid, a.occur_date, a.profit_ratio
), dd AS (
  SELECT uid, max(CASE WHEN peak = -100 THEN 0.0 ELSE (sign((peak - r) / (1.0 + peak / 100.0)) * floor(abs((peak - r) / (1.0 + peak / 100.0)) * 10000 + 0.5) / 10000 + 0.0) END) AS max_retracement
  FROM peaks GROUP BY uid
),
info AS (
  SELECT * EXCLUDE (rn), (CASE WHEN length(trim(CAST(open_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(open_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS od FROM (
    SELECT trim(cust_no) AS cust_no, * EXCLUDE (cust_no),
           row_number() OVER (PARTITION BY trim(cust_no) ORDER BY etl_dt DESC) AS rn
    FROM cust_info WHERE etl_dt <= DATE '2026-06-26')
  WHERE rn = 1
),
act AS (
  SELECT DISTINCT trim(cust_no) AS uid FROM stock_holdings WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26'
),
fund_ev AS (
  SELECT trim(cust_no) AS uid, max(CASE WHEN etl_dt >= DATE '2025-12-26' THEN 1 ELSE 0 END) AS recent
  FROM fund_holdings WHERE etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26' AND trim(fund_code) <> '863001' AND stock_asset > 10
  GROUP BY 1
), seg_keys AS (
  SELECT uid FROM fund_ev UNION SELECT uid FROM act UNION SELECT cust_no FROM info
), seg0 AS (
  SELECT k.uid,
         CASE WHEN f.recent = 1 THEN 1 WHEN f.uid IS NOT NULL THEN 2 ELSE 0 END AS is_fund_user,
         CASE WHEN a.uid IS NOT NULL AND i.cust_status = '0' AND i.is_org = '0' AND i.od <= DATE '2026-05-26' THEN 1 ELSE 0 END AS is_stock_user,
         CASE WHEN i.cust_status = '0' AND i.is_org = '0' AND trim(i.close_date) = '' AND i.od > DATE '2026-05-26' THEN 1 ELSE 0 END AS is_new_user,
         coalesce(i.cust_status = '0' AND i.is_org = '0' AND trim(i.close_date) = '', false) AS open_active
  FROM seg_keys k LEFT JOIN fund_ev f ON f.uid = k.uid LEFT JOIN act a ON a.uid = k.uid
  LEFT JOIN info i ON i.cust_no = k.uid
), seg AS (
  SELECT uid, is_fund_user, is_stock_user, is_new_user FROM seg0
  WHERE is_fund_user <> 0 OR is_stock_user <> 0 OR is_new_user <> 0 OR open_active
),
pop AS (
  SELECT uid, max_retracement AS v FROM dd
  WHERE uid IN (SELECT uid FROM seg WHERE is_stock_user = 1 OR is_fund_user = 1)
), pct AS (
  SELECT a.uid, 100.0 * (1 + (SELECT count(*) FROM pop b WHERE b.v < a.v)) / (SELECT count(*) FROM pop) AS pct
  FROM pop a
),
risk_base AS (
  SELECT p.uid, p.pct, CASE WHEN i.risk_tolerance = 'C1' THEN 0 WHEN i.risk_tolerance = 'C2' THEN 25 WHEN i.risk_tolerance = 'C3' THEN 50 WHEN i.risk_tolerance = 'C4' THEN 75 WHEN i.risk_tolerance = 'C5' THEN 100 ELSE 50 END AS grade,
         coalesce(i.cust_status = '0' AND i.is_org = '0' AND i.max_net_asset > 0, false) AS eligible
  FROM pct p LEFT JOIN info i ON i.cust_no = p.uid
), risk AS (
  SELECT uid, CASE WHEN eligible THEN grade END AS risk_score,
         CASE WHEN eligible THEN (sign(pct) * floor(abs(pct) * 100 + 0.5) / 100 + 0.0) END AS max_retracement_score,
         CASE WHEN eligible THEN (sign(pct / 2 + grade / 2) * floor(abs(pct / 2 + grade / 2) * 100 + 0.5) / 100 + 0.0) END AS score
  FROM risk_base
),
pr_raw AS (
  SELECT t.cust_no AS uid, 100.0 * CAST(coalesce(t.profit, 0) AS DOUBLE) AS num,
         CAST(b.base + coalesce(t.ain, 0) AS DOUBLE) AS divisor
  FROM (SELECT cust_no, sum(profit) AS profit, sum(ain) AS ain FROM daily GROUP BY cust_no) t
  JOIN first_row b ON t.cust_no = b.cust_no
), pr AS (
  SELECT uid, CASE WHEN divisor = 0 THEN 0.0 ELSE (sign(num / divisor) * floor(abs(num / divisor) * 10000 + 0.5) / 10000 + 0.0) END AS profit_ratio FROM pr_raw
),
cab AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, * EXCLUDE (cust_no) FROM cust_assets WHERE etl_dt BETWEEN DATE '2026-06-01' AND DATE '2026-06-26'
), dpos AS (
  SELECT cust_no, CAST(date_trunc('week', occur_date) AS DATE) AS wk, asset_jz + asset_rz AS asset,
         stk_gp_jz + stk_gz_jz + stk_hgt + stk_sgt + stk_rz + amend_amt AS stock
  FROM cab
), dpos2 AS (
  SELECT cust_no, wk, asset,
         CASE WHEN asset IS NULL OR asset = 0 THEN 0.0
              WHEN stock IS NOT NULL THEN (sign(100.0 * CAST(stock AS DOUBLE) / CAST(asset AS DOUBLE)) * floor(abs(100.0 * CAST(stock AS DOUBLE) / CAST(asset AS DOUBLE)) * 100 + 0.5) / 100 + 0.0) END AS pos
  FROM dpos
), cal AS (
  SELECT DISTINCT (CASE WHEN length(trim(CAST(occur_date AS VARCHAR))) = 8 THEN CAST(try_strptime(trim(CAST(occur_date AS VARCHAR)), '%Y%m%d') AS DATE) END) AS day FROM trade_calendar
  WHERE etl_dt = (SELECT max(etl_dt) FROM trade_calendar WHERE etl_dt <= DATE '2026-06-26')
), bounds AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, min(day) AS start_time, max(day) AS end_time,
         CAST(count(DISTINCT day) AS INTEGER) AS trading_days
  FROM cal WHERE day IS NOT NULL GROUP BY 1
), wkagg AS (
  SELECT cust_no, wk,
         sum(CASE WHEN asset IS NOT NULL AND pos IS NOT NULL THEN CAST(asset AS DOUBLE) * pos END) AS num,
         sum(CASE WHEN asset IS NOT NULL THEN CAST(asset AS DOUBLE) END) AS den,
         max(pos) AS mx, min(pos) AS mn
  FROM dpos2 GROUP BY cust_no, wk
), wkp AS (
  SELECT a.cust_no AS uid, b.start_time, b.end_time, '1W' AS type,
         CASE WHEN den IS NULL OR den = 0 THEN 0.0 ELSE (sign(num / den) * floor(abs(num / den) * 10000 + 0.5) / 10000 + 0.0) END AS stock_position,
         mx AS max_stk_position, mn AS min_stk_position, b.end_time AS init_date
  FROM wkagg a LEFT JOIN bounds b ON b.week_start = a.wk
),
ft AS (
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
),
shall AS (
  SELECT DISTINCT trim(cuid) AS cuid, trim(cust_no) AS cust_no, trim(sec_code) AS sec_code, trim(sec_type) AS sec_type,
         stock_balance, cost_amount, stock_asset, occur_date, etl_dt
  FROM stock_holdings WHERE etl_dt <= DATE '2026-06-26'
), shk AS (
  SELECT *, row_number() OVER (PARTITION BY cuid, cust_no, sec_code
                               ORDER BY etl_dt, occur_date, stock_balance, cost_amount, stock_asset) AS rk
  FROM shall WHERE stock_balance IS NOT NULL AND cost_amount IS NOT NULL
), lots AS (
  SELECT cuid, cust_no, sec_code, stock_balance, cost_amount, min(etl_dt) AS bdate
  FROM shk GROUP BY cuid, cust_no, sec_code, stock_balance, cost_amount
), spells AS (
  SELECT a.cuid, a.cust_no AS uid, a.sec_code, l.bdate, a.etl_dt AS edate,
         CAST(date_diff('day', l.bdate, a.etl_dt) AS INTEGER) AS holdday
  FROM shk a
  LEFT JOIN shk b ON b.cuid = a.cuid AND b.cust_no = a.cust_no AND b.sec_code = a.sec_code AND b.rk = a.rk + 1
  JOIN lots l ON l.cuid = a.cuid AND l.cust_no = a.cust_no AND l.sec_code = a.sec_code
             AND l.stock_balance = a.stock_balance AND l.cost_amount = a.cost_amount
  WHERE (b.rk IS NULL OR b.stock_balance <> a.stock_balance)
    AND a.etl_dt BETWEEN DATE '2025-06-26' AND DATE '2026-06-26' AND l.bdate < a.etl_dt AND a.etl_dt <> DATE '2026-06-26'
),
cust_days AS (
  SELECT uid, (sign(avg(holdday)) * floor(abs(avg(holdday)) * 100 + 0.5) / 100 + 0.0) AS holdday_avg FROM spells GROUP BY uid
), net_assets AS (
  SELECT uid, sum(asset_jz + net_asset_rz) AS net_asset
  FROM (SELECT DISTINCT trim(cust_no) AS uid, * EXCLUDE (cust_no) FROM cust_assets
        WHERE occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26') GROUP BY uid
),
card_new AS (
  SELECT i.cust_no AS uid, CAST(CASE WHEN i.education_level IN ('硕士') THEN 0.3 WHEN i.education_level IN ('学士') THEN 0.2 WHEN i.education_level IN ('大专') THEN 0.2 WHEN i.education_level IN ('博士') THEN 0.1 WHEN i.education_level IN ('高中', '中专', '初中及以下') THEN 0.1 ELSE 0 END AS DECIMAL(10,2)) AS eduscore, CAST(CASE WHEN i.profession IN ('10') THEN 1.8 WHEN i.profession IN ('26') THEN 0.8 WHEN i.profession IN ('28', '27', '14', '98', '17') THEN 0.5 WHEN i.profession IN ('12', '32', '16', '29') THEN 0.3 WHEN i.profession IN ('15', '11', '01', '23', '02') THEN 0.2 WHEN i.profession IN ('03', '04', '05', '06', '07', '09', '13', '99') THEN 0.1 ELSE 0 END AS DECIMAL(10,2)) AS pfscore, CAST(CASE WHEN date_diff('day', i.od, DATE '2026-06-26') >= 1095 THEN 0.1 WHEN date_diff('day', i.od, DATE '2026-06-26') >= 365 THEN 0.2 WHEN date_diff('day', i.od, DATE '2026-06-26') >= 90 THEN 0.7 WHEN date_diff('day', i.od, DATE '2026-06-26') >= 30 THEN 0.9 ELSE 1.2 END AS DECIMAL(10,2)) AS tagescore, CAST(CASE WHEN b.uid IS NOT NULL AND b.n122_ever > 0 THEN CASE WHEN b.n120_3m >= 10 THEN 4 WHEN b.n120_3m >= 5 THEN 3 WHEN b.n120_3m >= 2 THEN 2.5 WHEN b.n120_3m = 1 THEN 1.8 ELSE 0.9 END END AS DECIMAL(10,2)) AS hfscore, CAST(CASE WHEN b.uid IS NOT NULL AND b.redeem_14d = 1 THEN 2.5 END AS DECIMAL(10,2)) AS rds, CAST(CASE WHEN a.uid IS NOT NULL THEN CASE WHEN a.net_asset >= 1000000 THEN 0.9 WHEN a.net_asset >= 500000 THEN 0.8 WHEN a.net_asset >= 200000 THEN 0.5 WHEN a.net_asset >= 50000 THEN 0.3 WHEN a.net_asset >= 10000 THEN 0.15 WHEN a.net_asset >= 0 THEN 0.1 END END AS DECIMAL(10,2)) AS assets, CAST(CASE WHEN b.uid IS NOT NULL THEN CASE WHEN b.deposits_7d >= 500000 THEN 1.8 WHEN b.deposits_7d >= 200000 THEN 1.6 WHEN b.deposits_7d > 0 THEN 0.7 WHEN b.deposits_7d = 0 THEN 0 END END AS DECIMAL(10,2)) AS bnks, CAST(CASE WHEN w.uid IS NOT NULL THEN CASE WHEN w.stock_position >= 70 THEN 0.1 WHEN w.stock_position >= 40 THEN 0.45 WHEN w.stock_position > 0 THEN 0.9 ELSE 0.5 END END AS DECIMAL(10,2)) AS ps, CAST(CASE WHEN p.uid IS NOT NULL THEN CASE WHEN p.profit_ratio >= 40 THEN 0.2 WHEN p.profit_ratio >= 20 THEN 0.3 WHEN p.profit_ratio >= -10 THEN 0.35 ELSE 0 END END AS DECIMAL(10,2)) AS rs, CAST(CASE WHEN d.uid IS NOT NULL THEN CASE WHEN d.max_retracement >= 20 THEN 0.15 WHEN d.max_retracement >= 10 THEN 0.25 WHEN d.max_retracement > 0 THEN 0.5 ELSE 0.25 END END AS DECIMAL(10,2)) AS fs, CAST(CASE WHEN h.uid IS NOT NULL THEN CASE WHEN h.holdday_avg >= 180 THEN 0.15 WHEN h.holdday_avg >= 90 THEN 0.4 WHEN h.holdday_avg >= 60 THEN 0.4 ELSE 0.3 END END AS DECIMAL(10,2)) AS hs, CAST(CASE WHEN i.risk_tolerance IN ('C5') THEN 0.3 WHEN i.risk_tolerance IN ('C4') THEN 0.1 WHEN i.risk_tolerance IN ('C3') THEN 0.1 ELSE 0 END AS DECIMAL(10,2)) AS risks, CAST(CASE WHEN b.uid IS NOT NULL AND b.n120_ever > 0 AND b.any122 = 0 THEN CASE WHEN b.n120_ever >= 10 THEN 3 WHEN b.n120_ever >= 5 THEN 2.5 WHEN b.n120_ever >= 2 THEN 1.8 ELSE 1.5 END END AS DECIMAL(10,2)) AS nfs, CAST(CASE WHEN b.uid IS NOT NULL AND b.n122_ever > 0 THEN CASE WHEN b.amt120_3m >= 500000 THEN 2.8 WHEN b.amt120_3m >= 100000 THEN 2.5 WHEN b.amt120_3m >= 2000 THEN 2 ELSE 1 END END AS DECIMAL(10,2)) AS amts, CAST(CASE WHEN b.uid IS NOT NULL THEN CASE WHEN b.visits_7d >= 10 THEN 1 WHEN b.visits_7d >= 5 THEN 1.5 WHEN b.visits_7d >= 2 THEN 1.2 WHEN b.visits_7d = 1 THEN 0.8 END END AS DECIMAL(10,2)) AS vts
  FROM info i LEFT JOIN seg s ON s.uid = i.cust_no LEFT JOIN bf b ON b.uid = i.cust_no
  LEFT JOIN (SELECT * FROM wkp WHERE init_date = DATE '2026-06-26') w ON w.uid = i.cust_no
  LEFT JOIN net_assets a ON a.uid = i.cust_no LEFT JOIN pr p ON p.uid = i.cust_no
  LEFT JOIN dd d ON d.uid = i.cust_no LEFT JOIN cust_days h ON h.uid = i.cust_no 
  WHERE i.cust_status = '0' AND i.is_org = '0' AND i.max_net_asset > 0 AND i.risk_tolerance IN ('C3', 'C4', 'C5') AND (s.is_fund_user IN (1, 2) OR s.is_stock_user = 1 OR s.is_new_user = 1)
),
card_existing AS (
  SELECT i.cust_no AS uid, CAST(CASE WHEN i.education_level IN ('硕士') THEN 0.4 WHEN i.education_level IN ('学士') THEN 0.2 WHEN i.education_level IN ('大专') THEN 0.2 WHEN i.education_level IN ('博士') THEN 0.2 WHEN i.education_level IN ('高中', '中专', '初中及以下') THEN 0.1 ELSE 0 END AS DECIMAL(10,2)) AS eduscore, CAST(CASE WHEN i.profession IN ('29', '10', '08') THEN 1 WHEN i.profession IN ('16', '12', '27', '14', '24', '32', '13') THEN 0.4 WHEN i.profession IN ('11', '23', '17', '01') THEN 0.3 WHEN i.profession IN ('15', '98', '28', '02') THEN 0.2 WHEN i.profession IN ('03', '04', '05', '06', '07', '09', '99') THEN 0.1 ELSE 0 END AS DECIMAL(10,2)) AS pfscore, CAST(CASE WHEN date_diff('day', i.od, DATE '2026-06-26') >= 1095 THEN 0.1 WHEN date_diff('day', i.od, DATE '2026-06-26') >= 365 THEN 0.3 WHEN date_diff('day', i.od, DATE '2026-06-26') >= 90 THEN 0.4 WHEN date_diff('day', i.od, DATE '2026-06-26') >= 30 THEN 1 ELSE 1.5 END AS DECIMAL(10,2)) AS tagescore, CAST(CASE WHEN b.uid IS NOT NULL AND b.n122_ever > 0 THEN CASE WHEN b.n122_3m >= 10 THEN 3 WHEN b.n122_3m >= 5 THEN 2.5 WHEN b.n122_3m >= 2 THEN 2 WHEN b.n122_3m = 1 THEN 1.5 ELSE 0.8 END END AS DECIMAL(10,2)) AS hfscore, CAST(CASE WHEN b.uid IS NOT NULL AND b.redeem_14d = 1 THEN 1.8 END AS DECIMAL(10,2)) AS rds, CAST(CASE WHEN a.uid IS NOT NULL THEN CASE WHEN a.net_asset >= 1000000 THEN 0.4 WHEN a.net_asset >= 500000 THEN 0.3 WHEN a.net_asset >= 200000 THEN 0.3 WHEN a.net_asset >= 50000 THEN 0.2 WHEN a.net_asset >= 10000 THEN 0.2 WHEN a.net_asset >= 0 THEN 0.1 END END AS DECIMAL(10,2)) AS assets, CAST(CASE WHEN b.uid IS NOT NULL THEN CASE WHEN b.deposits_7d >= 500000 THEN 1.2 WHEN b.deposits_7d >= 200000 THEN 1 WHEN b.deposits_7d > 0 THEN 0.4 WHEN b.deposits_7d = 0 THEN 0 END END AS DECIMAL(10,2)) AS bnks, CAST(CASE WHEN w.uid IS NOT NULL THEN CASE WHEN w.stock_position >= 70 THEN 0.1 WHEN w.stock_position >= 40 THEN 0.3 WHEN w.stock_position > 0 THEN 0.5 ELSE 0.3 END END AS DECIMAL(10,2)) AS ps, CAST(CASE WHEN p.uid IS NOT NULL THEN CASE WHEN p.profit_ratio >= 40 THEN 0.1 WHEN p.profit_ratio >= 20 THEN 0.2 WHEN p.profit_ratio >= -10 THEN 0.3 ELSE 0 END END AS DECIMAL(10,2)) AS rs, CAST(CASE WHEN d.uid IS NOT NULL THEN CASE WHEN d.max_retracement >= 20 THEN 0.1 WHEN d.max_retracement >= 10 THEN 0.2 WHEN d.max_retracement > 0 THEN 0.3 ELSE 0.2 END END AS DECIMAL(10,2)) AS fs, CAST(CASE WHEN h.uid IS NOT NULL THEN CASE WHEN h.holdday_avg >= 180 THEN 0.1 WHEN h.holdday_avg >= 90 THEN 0.2 WHEN h.holdday_avg >= 60 THEN 0.2 ELSE 0.2 END END AS DECIMAL(10,2)) AS hs, CAST(CASE WHEN i.risk_tolerance IN ('C5') THEN 0.3 WHEN i.risk_tolerance IN ('C4') THEN 0.1 WHEN i.risk_tolerance IN ('C3') THEN 0.1 ELSE 0 END AS DECIMAL(10,2)) AS risks, CAST(CASE WHEN b.uid IS NOT NULL AND b.n120_ever > 0 AND b.any122 = 0 THEN CASE WHEN b.n120_ever >= 10 THEN 1 WHEN b.n120_ever >= 5 THEN 0.6 WHEN b.n120_ever >= 2 THEN 0.5 ELSE 0.3 END END AS DECIMAL(10,2)) AS nfs, CAST(CASE WHEN b.uid IS NOT NULL AND b.n122_ever > 0 THEN CASE WHEN b.amt122_3m >= 500000 THEN 2.7 WHEN b.amt122_3m >= 100000 THEN 2.2 WHEN b.amt122_3m >= 2000 THEN 1.8 ELSE 1.2 END END AS DECIMAL(10,2)) AS amts, CAST(CASE WHEN b.uid IS NOT NULL THEN CASE WHEN b.visits_7d >= 10 THEN 2.6 WHEN b.visits_7d >= 5 THEN 2.4 WHEN b.visits_7d >= 2 THEN 2.2 WHEN b.visits_7d = 1 THEN 1.5 END END AS DECIMAL(10,2)) AS vts
  FROM info i LEFT JOIN seg s ON s.uid = i.cust_no LEFT JOIN bf b ON b.uid = i.cust_no
  LEFT JOIN (SELECT * FROM wkp WHERE init_date = DATE '2026-06-26') w ON w.uid = i.cust_no
  LEFT JOIN net_assets a ON a.uid = i.cust_no LEFT JOIN pr p ON p.uid = i.cust_no
  LEFT JOIN dd d ON d.uid = i.cust_no LEFT JOIN cust_days h ON h.uid = i.cust_no 
  WHERE i.cust_status = '0' AND i.is_org = '0' AND i.max_net_asset > 0 AND i.risk_tolerance IN ('C3', 'C4', 'C5') AND (s.is_fund_user IN (1, 2) OR s.is_stock_user = 1 OR s.is_new_user = 1)
),
pnew AS (SELECT *, CAST(coalesce(eduscore, 0) + coalesce(pfscore, 0) + coalesce(tagescore, 0) + coalesce(hfscore, 0) + coalesce(rds, 0) + coalesce(assets, 0) + coalesce(bnks, 0) + coalesce(ps, 0) + coalesce(rs, 0) + coalesce(fs, 0) + coalesce(hs, 0) + coalesce(risks, 0) + coalesce(nfs, 0) + coalesce(amts, 0) + coalesce(vts, 0) AS DECIMAL(10,2)) AS score FROM card_new
), pexist AS (SELECT *, CAST(coalesce(eduscore, 0) + coalesce(pfscore, 0) + coalesce(tagescore, 0) + coalesce(hfscore, 0) + coalesce(rds, 0) + coalesce(assets, 0) + coalesce(bnks, 0) + coalesce(ps, 0) + coalesce(rs, 0) + coalesce(fs, 0) + coalesce(hs, 0) + coalesce(risks, 0) + coalesce(nfs, 0) + coalesce(amts, 0) + coalesce(vts, 0) AS DECIMAL(10,2)) AS score FROM card_existing
),
fh AS (
  SELECT DISTINCT trim(cust_no) AS cust_no, trim(fund_code) AS fund_code, stock_balance, stock_asset, occur_date, etl_dt
  FROM fund_holdings WHERE etl_dt BETWEEN DATE '2026-03-18' AND DATE '2026-06-26' AND occur_date BETWEEN DATE '2026-03-18' AND DATE '2026-06-26'
), fpairs AS (
  SELECT cust_no AS uid, fund_code, date_diff('day', max(occur_date), DATE '2026-06-26') AS diff,
         coalesce(sum(CASE WHEN occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26' THEN stock_asset END), 0) AS value
  FROM fh WHERE fund_code <> '863001' GROUP BY cust_no, fund_code
), fshare AS (
  SELECT p.uid, p.fund_code, p.diff,
         CASE WHEN t.total = 0 THEN 0.0 ELSE CAST(p.value AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
  FROM fpairs p JOIN (SELECT uid, sum(value) AS total FROM fpairs GROUP BY uid) t ON t.uid = p.uid
), fa AS (
  SELECT uid, fund_code, share * (1.0 - diff / 100.0) AS score FROM fshare
),
sh AS (
  SELECT DISTINCT trim(cuid) AS cuid, trim(cust_no) AS cust_no, trim(sec_code) AS sec_code, trim(sec_type) AS sec_type,
         stock_balance, cost_amount, stock_asset, occur_date, etl_dt
  FROM stock_holdings WHERE etl_dt BETWEEN DATE '2026-03-18' AND DATE '2026-06-26' AND occur_date BETWEEN DATE '2026-03-18' AND DATE '2026-06-26'
),
spairs AS (
  SELECT cust_no AS uid, sec_code AS stock_code,
         max(CASE WHEN sec_type IN ('66', '67') AND occur_date > DATE '2026-03-18' THEN occur_date END) AS last,
         coalesce(sum(CASE WHEN occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26' THEN stock_asset END), 0) AS value
  FROM sh GROUP BY cust_no, sec_code
), cad AS (
  SELECT uid, sum(coalesce(asset_jz, 0) + coalesce(asset_rz, 0)) AS asset
  FROM (SELECT DISTINCT trim(cust_no) AS uid, * EXCLUDE (cust_no) FROM cust_assets
        WHERE occur_date = DATE '2026-06-26' AND etl_dt = DATE '2026-06-26') GROUP BY uid
), sa AS (
  SELECT p.uid, p.stock_code,
         3.0 * (1.0 + CASE WHEN c.asset = 0 THEN 0.0 ELSE CAST(p.value AS DOUBLE) / CAST(c.asset AS DOUBLE) END)
             * (1.0 - date_diff('day', p.last, DATE '2026-06-26') / 100.0) AS score
  FROM spairs p LEFT JOIN cad c ON c.uid = p.uid WHERE p.last IS NOT NULL
),
tags AS (
  SELECT DISTINCT trim(code) AS code, species_type, tag_type AS kind, tag_value, weight, init_date FROM instrument_tags
  WHERE init_date = (SELECT max(init_date) FROM instrument_tags WHERE init_date <= DATE '2026-06-26')
),
scored AS (
  SELECT f.uid, t.tag_value, t.kind, f.score, t.weight FROM fa f JOIN tags t ON t.code = f.fund_code AND t.species_type = 'fund'
  UNION ALL
  SELECT s.uid, t.tag_value, t.kind, s.score, t.weight FROM sa s
  JOIN tags t ON t.code = s.stock_code AND t.species_type = 'stock' AND t.tag_value IS NOT NULL AND t.tag_value NOT IN ('上证指数', '中证1000', '中证800', '创业板综', '沪深300', '国企一带一路', '预亏预减', '预盈预增', '500SNLV', '中证500')
), ta AS (
  SELECT uid, coalesce(tag_value || '#' || kind, kind) AS tag_type, tag_value,
         sum(coalesce(score * CAST(weight AS DOUBLE), 0.0)) AS score
  FROM scored GROUP BY uid, tag_value, kind
),
tdict AS (
  SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS INTEGER) AS position
  FROM (SELECT DISTINCT coalesce(tag_value || '#' || kind, kind) AS tag FROM tags)
),
ftypes AS (
  SELECT DISTINCT trim(fund_type) AS fund_type, fund_type_name FROM fund_types
  WHERE init_date = (SELECT max(init_date) FROM fund_types WHERE init_date <= DATE '2026-06-26')
), ftdict AS (
  SELECT fund_type, CAST(row_number() OVER (ORDER BY fund_type) AS INTEGER) AS position
  FROM (SELECT DISTINCT fund_type FROM ftypes)
), fmap AS (
  SELECT t.code AS fund_code, y.fund_type
  FROM (SELECT DISTINCT code, tag_value FROM tags WHERE species_type = 'fund' AND kind = 'dfType') t
  JOIN ftypes y ON t.tag_value = y.fund_type_name
),
lp AS (
  SELECT cust_no AS uid, fund_code, app_amt, cfm_amt, occur_date FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_no, fund_code
                                 ORDER BY etl_dt DESC, occur_date DESC, app_amt DESC, cfm_amt DESC NULLS LAST) AS rn
    FROM ft WHERE business_code IN ('120', '122') AND app_amt > 1)
  WHERE rn = 1
),
pft AS (
  SELECT lp.uid, lp.fund_code, m.fund_type FROM lp JOIN fmap m ON m.fund_code = lp.fund_code
),
held AS (
  SELECT DISTINCT trim(cust_no) AS uid, trim(fund_code) AS fund_code FROM fund_holdings
  WHERE etl_dt = DATE '2026-06-26' AND stock_balance > 10 AND trim(fund_code) <> '863001'
), hft AS (
  SELECT DISTINCT h.uid, 'hold' AS type, m.fund_type AS cust_fundtype FROM held h JOIN fmap m ON m.fund_code = h.fund_code
),
idx AS (
  SELECT max_by(chg_1y, init_date) AS chg FROM index_returns
  WHERE secucode = 'BX1001' AND tradedate = DATE '2026-06-26' AND init_date <= DATE '2026-06-26'
),
sft AS (
  SELECT w.uid, 'suitable' AS type, CASE WHEN w.stock_position = 0 THEN CASE WHEN r.score >= 60 THEN '100' WHEN r.score >= 50 THEN '101' WHEN r.score >= 45 THEN '102' WHEN r.score >= 30 THEN '104' WHEN r.score >= 25 THEN '105' ELSE '106' END
              WHEN w.stock_position >= 50 AND p.profit_ratio IS NOT NULL AND x.chg IS NOT NULL AND p.profit_ratio < x.chg THEN CASE WHEN r.score >= 70 THEN '100' WHEN r.score >= 65 THEN '108' WHEN r.score >= 50 THEN '101' WHEN r.score >= 40 THEN '102' WHEN r.score >= 30 THEN '104' WHEN r.score >= 25 THEN '105' ELSE '106' END
              WHEN w.stock_position >= 50 AND p.profit_ratio IS NOT NULL AND x.chg IS NOT NULL AND p.profit_ratio >= x.chg THEN CASE WHEN r.score >= 70 THEN '100' WHEN r.score >= 60 THEN '101' WHEN r.score >= 50 THEN '102' WHEN r.score >= 30 THEN '104' WHEN r.score >= 20 THEN '105' ELSE '106' END
              WHEN w.stock_position > 0 AND w.stock_position < 50 AND p.profit_ratio IS NOT NULL AND x.chg IS NOT NULL AND p.profit_ratio >= x.chg THEN CASE WHEN r.score >= 60 THEN '100' WHEN r.score >= 50 THEN '101' WHEN r.score >= 40 THEN '102' WHEN r.score >= 30 THEN '104' WHEN r.score >= 25 THEN '105' ELSE '106' END
              WHEN w.stock_position > 0 AND w.stock_position < 50 AND p.profit_ratio IS NOT NULL AND x.chg IS NOT NULL AND p.profit_ratio < x.chg THEN CASE WHEN r.score >= 70 THEN '100' WHEN r.score >= 60 THEN '108' WHEN r.score >= 50 THEN '101' WHEN r.score >= 40 THEN '102' WHEN r.score >= 20 THEN '104' WHEN r.score >= 10 THEN '105' ELSE '106' END
         END AS cust_fundtype
  FROM (SELECT uid, stock_position FROM wkp WHERE init_date = DATE '2026-06-26') w
  JOIN (SELECT uid, score FROM risk WHERE risk_score IS NOT NULL) r ON r.uid = w.uid
  LEFT JOIN pr p ON p.uid = w.uid
  CROSS JOIN idx x
),
pref AS (
  SELECT DISTINCT uid, type, cust_fundtype FROM (SELECT * FROM hft UNION ALL SELECT * FROM sft)
),
hp AS (
  SELECT cuid, uid, avg(holdday) AS mean_days FROM spells GROUP BY cuid, uid
),
wkeys AS (
  SELECT uid FROM seg UNION SELECT uid FROM pr UNION SELECT uid FROM dd UNION SELECT uid FROM hp
  UNION SELECT uid FROM wkp WHERE init_date = DATE '2026-06-26' UNION SELECT uid FROM risk UNION SELECT uid FROM pnew UNION SELECT uid FROM pexist
)
SELECT k.uid, CAST(coalesce(s.is_fund_user, 0) AS INTEGER) AS is_fund_user, CAST(coalesce(s.is_stock_user, 0) AS INTEGER) AS is_stock_user,
       CAST(coalesce(s.is_new_user, 0) AS INTEGER) AS is_new_user, p.profit_ratio, d.max_retracement,
       (SELECT avg((sign(h.mean_days) * floor(abs(h.mean_days) * 100 + 0.5) / 100 + 0.0)) FROM hp h WHERE h.uid = k.uid) AS holdday_avg,
       w.stock_position, r.risk_score, r.score AS risk_total, n.score AS new_fund_score, e.score AS existing_fund_score
FROM wkeys k LEFT JOIN seg s ON s.uid = k.uid LEFT JOIN pr p ON p.uid = k.uid LEFT JOIN dd d ON d.uid = k.uid
LEFT JOIN (SELECT * FROM wkp WHERE init_date = DATE '2026-06-26') w ON w.uid = k.uid LEFT JOIN risk r ON r.uid = k.uid
LEFT JOIN pnew n ON n.uid = k.uid LEFT JOIN pexist e ON e.uid = k.uid
