-- Fund-type dictionary in force at 2026-06-26.
WITH tags AS (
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
)
SELECT fund_type, position FROM ftdict
