-- Tag dictionary of the tag version in force at 2026-06-26.
WITH tags AS (
  SELECT DISTINCT trim(code) AS code, species_type, tag_type AS kind, tag_value, weight, init_date FROM instrument_tags
  WHERE init_date = (SELECT max(init_date) FROM instrument_tags WHERE init_date <= DATE '2026-06-26')
),
tdict AS (
  SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS INTEGER) AS position
  FROM (SELECT DISTINCT coalesce(tag_value || '#' || kind, kind) AS tag FROM tags)
)
SELECT tag, position FROM tdict
