SELECT snapshot_id, last_update,
       try_strptime(regexp_extract(last_update, '^\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?$'),
                    '%Y-%m-%d %H:%M:%S') AS version
FROM raw_snapshots
