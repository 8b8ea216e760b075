-- Best tag per customer.
WITH fh AS (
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
)
SELECT uid, arg_max(tag_type, (score, tag_type)) AS member, max(score) AS score, count(*) AS members
FROM ta GROUP BY uid
