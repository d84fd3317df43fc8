WITH prices AS (
    SELECT datasheet_id,
           min(try_cast(regexp_extract(cost, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)) AS points
    FROM load_model_costs
    GROUP BY datasheet_id
)
SELECT datasheet_id, faction_id, role,
       row_number() OVER (PARTITION BY faction_id, role ORDER BY points, datasheet_id)::INTEGER AS rank_no,
       name, points
FROM prices JOIN load_datasheets ON id = datasheet_id
WHERE points IS NOT NULL
QUALIFY rank_no <= 3
