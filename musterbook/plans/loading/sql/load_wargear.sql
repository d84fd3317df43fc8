WITH newest AS (
    SELECT r.datasheet_id,
           try_cast(regexp_extract(line, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS line,
           try_cast(regexp_extract(line_in_wargear, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)
               AS line_in_wargear,
           dice, name, description, range, type, a, bs_ws, s, ap, r.d, r.snapshot_id, r.row_id
    FROM raw_wargear r
    SEMI JOIN load_datasheets d ON d.id = r.datasheet_id AND d.inserted_in <= r.snapshot_id
    QUALIFY r.snapshot_id = max(r.snapshot_id) OVER (PARTITION BY r.datasheet_id)
)
SELECT * EXCLUDE (snapshot_id, row_id), snapshot_id AS inserted_in
FROM newest n
WHERE line IS NOT NULL
  AND line_in_wargear IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY datasheet_id, line, line_in_wargear)
