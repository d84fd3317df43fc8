WITH loaded AS (SELECT * FROM version_gate WHERE decision = 'load'),
rules AS (SELECT * FROM raw_rules SEMI JOIN loaded USING (snapshot_id))
SELECT (SELECT count(DISTINCT id) FROM raw_factions SEMI JOIN loaded USING (snapshot_id)) AS factions,
       (SELECT count(DISTINCT id) FROM raw_datasheets SEMI JOIN loaded USING (snapshot_id)) AS datasheets,
       (SELECT count(DISTINCT id) FROM rules WHERE file_name = 'Stratagems.csv') AS stratagems,
       (SELECT count(DISTINCT id) FROM rules WHERE file_name = 'Abilities.csv') AS abilities,
       (SELECT max(version) FROM loaded) AS last_update
