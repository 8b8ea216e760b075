-- Attributes per user: for each field name the value of the latest object that gives one.
WITH log AS (
  SELECT *, coalesce(json_valid(props) AND json_type(props) = 'OBJECT', false) AS is_object
  FROM (SELECT DISTINCT * FROM events) WHERE user_id IS NOT NULL
), named AS (
  SELECT user_id, ts, event_id, props, unnest(json_keys(props)) AS name FROM log WHERE is_object
), given AS (
  SELECT *, CASE json_type(props, '$."' || name || '"') WHEN 'VARCHAR' THEN props ->> ('$."' || name || '"')
            WHEN 'NULL' THEN NULL ELSE CAST(props -> ('$."' || name || '"') AS VARCHAR) END AS value
  FROM named
), latest AS (
  SELECT user_id, name, value FROM given WHERE value IS NOT NULL AND trim(value) <> ''
  QUALIFY row_number() OVER (PARTITION BY user_id, name
                             ORDER BY ts DESC NULLS LAST, event_id DESC, encode(props) DESC) = 1
), attributes AS (
  SELECT user_id, map_from_entries(list(struct_pack(k := name, v := value) ORDER BY name)) AS attrs
  FROM latest GROUP BY user_id
), counts AS (
  SELECT user_id, count(*) FILTER (is_object) AS merged, count(*) FILTER (NOT is_object) AS rejected
  FROM log GROUP BY user_id
)
SELECT user_id, coalesce(attrs, MAP {}) AS attrs, merged, rejected FROM counts LEFT JOIN attributes USING (user_id)
