-- Tags of each instrument in the version in force at 2026-06-26, nested.
WITH t AS (
  SELECT trim(code) AS code, species_type, tag_type, tag_value, weight
  FROM (SELECT DISTINCT * FROM instrument_tags WHERE init_date = (SELECT max(init_date) FROM instrument_tags WHERE init_date <= DATE '2026-06-26'))
), items AS (
  SELECT code, species_type,
         coalesce(list({'tag_type': tag_type, 'tag_value': tag_value, 'weight': weight} ORDER BY tag_type, tag_value, weight NULLS FIRST)
                  FILTER (WHERE tag_value IS NOT NULL), []) AS tags
  FROM t GROUP BY code, species_type
), kinds AS (
  SELECT code, species_type, tag_type, list(DISTINCT tag_value ORDER BY tag_value) AS vals
  FROM t WHERE tag_value IS NOT NULL GROUP BY code, species_type, tag_type
), maps AS (
  SELECT code, species_type, map(list(tag_type), list(vals)) AS by_type FROM kinds GROUP BY code, species_type
)
SELECT i.code, i.species_type, i.tags, coalesce(m.by_type, MAP {}) AS by_type, CAST(len(i.tags) AS INTEGER) AS n_tags
FROM items i LEFT JOIN maps m ON m.code = i.code AND m.species_type = i.species_type
