SELECT id, name, type, edition, version,
       try_strptime(regexp_extract(errata_date, '^(\d\d?\.\d\d?\.\d{4})( |$)', 1), '%d.%m.%Y')::DATE AS errata_date,
       errata_link,
       min(snapshot_id) OVER (PARTITION BY id) AS inserted_in
FROM raw_sources
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, row_id DESC) = 1
