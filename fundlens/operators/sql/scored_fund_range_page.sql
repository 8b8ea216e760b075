SELECT uid, fund_code, position, score, in_range
FROM (SELECT uid, fund_code, score,
             row_number() OVER (PARTITION BY uid ORDER BY fund_code) - 1 AS position,
             count(*) OVER (PARTITION BY uid) AS in_range
      FROM ({{fund_affinity}})
      WHERE fund_code >= '000000' AND fund_code < '020000')
WHERE position BETWEEN 1 AND 3
