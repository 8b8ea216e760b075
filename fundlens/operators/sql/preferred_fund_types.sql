-- Preferred fund types.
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
tags AS (
  SELECT DISTINCT trim(code) AS code, species_type, tag_type AS kind, tag_value, weight, init_date FROM instrument_tags
  WHERE init_date = (SELECT max(init_date) FROM instrument_tags WHERE init_date <= DATE '2026-06-26')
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
held AS (
  SELECT DISTINCT trim(cust_no) AS uid, trim(fund_code) AS fund_code FROM fund_holdings
  WHERE etl_dt = DATE '2026-06-26' AND stock_balance > 10 AND trim(fund_code) <> '863001'
), hft AS (
  SELECT DISTINCT h.uid, 'hold' AS type, m.fund_type AS cust_fundtype FROM held h JOIN fmap m ON m.fund_code = h.fund_code
),
pref AS (
  SELECT DISTINCT uid, type, cust_fundtype FROM (SELECT * FROM hft UNION ALL SELECT * FROM sft)
)
SELECT *, DATE '2026-06-26' AS init_date FROM pref
