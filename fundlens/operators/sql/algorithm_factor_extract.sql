WITH customer_segments AS ({{customer_segments}}),
feature_values AS (
    SELECT uid, 'customer_segments.' || name AS key, value
    FROM (UNPIVOT (SELECT uid, CAST(is_fund_user AS DOUBLE) AS is_fund_user, CAST(is_stock_user AS DOUBLE) AS is_stock_user,
                          CAST(is_new_user AS DOUBLE) AS is_new_user FROM customer_segments)
          ON is_fund_user, is_stock_user, is_new_user INTO NAME name VALUE value)
    UNION ALL SELECT uid, 'period_return.profit_ratio', CAST(profit_ratio AS DOUBLE) FROM ({{period_return}})
    UNION ALL SELECT uid, 'max_drawdown.max_retracement', CAST(max_retracement AS DOUBLE) FROM ({{max_drawdown}})
    UNION ALL
    SELECT uid, 'weekly_position.' || name, value
    FROM (UNPIVOT (SELECT uid, CAST(stock_position AS DOUBLE) AS stock_position,
                          CAST(max_stk_position AS DOUBLE) AS max_stk_position,
                          CAST(min_stk_position AS DOUBLE) AS min_stk_position
                   FROM ({{weekly_position}}) WHERE init_date = DATE '2026-06-26')
          ON stock_position, max_stk_position, min_stk_position INTO NAME name VALUE value)
    UNION ALL
    SELECT uid, 'risk_tolerance.' || name, value
    FROM (UNPIVOT (SELECT uid, CAST(risk_score AS DOUBLE) AS risk_score,
                          CAST(max_retracement_score AS DOUBLE) AS max_retracement_score,
                          CAST(score AS DOUBLE) AS score FROM ({{risk_tolerance}}))
          ON risk_score, max_retracement_score, score INTO NAME name VALUE value)
    UNION ALL SELECT uid, 'propensity_new_fund.score', CAST(score AS DOUBLE) FROM ({{propensity_new_fund}})
    UNION ALL SELECT uid, 'propensity_existing_fund.score', CAST(score AS DOUBLE) FROM ({{propensity_existing_fund}})),
wanted AS (
    SELECT DISTINCT a.algorithm_id, f.factor_table || '.' || f.factor_column AS key,
           list_filter(list_transform(string_split(coalesce(a.apply_client_scope, ''), '|'), lambda x: trim(x)), lambda x: x <> '') AS scope
    FROM algorithms a JOIN factors f USING (algorithm_id)
    WHERE a.algorithm_state = '0' AND f.is_del = '0' AND f.factor_type = '0'
      AND f.factor_table || '.' || f.factor_column IN (
          'customer_segments.is_fund_user', 'customer_segments.is_stock_user', 'customer_segments.is_new_user',
          'period_return.profit_ratio', 'max_drawdown.max_retracement', 'weekly_position.stock_position',
          'weekly_position.max_stk_position', 'weekly_position.min_stk_position', 'risk_tolerance.risk_score',
          'risk_tolerance.max_retracement_score', 'risk_tolerance.score', 'propensity_new_fund.score',
          'propensity_existing_fund.score'))
SELECT w.algorithm_id, s.uid, map(list(w.key ORDER BY w.key), list(v.value ORDER BY w.key)) AS factors
FROM wanted w JOIN customer_segments s
  ON len(w.scope) = 0
  OR (list_contains(w.scope, '基金客户') AND s.is_fund_user IN (1, 2))
  OR (list_contains(w.scope, '股票客户') AND s.is_stock_user = 1)
  OR (list_contains(w.scope, '新客户') AND s.is_new_user = 1)
LEFT JOIN feature_values v ON v.uid = s.uid AND v.key = w.key
GROUP BY w.algorithm_id, s.uid
