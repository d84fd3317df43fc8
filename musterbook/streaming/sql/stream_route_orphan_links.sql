SELECT snapshot_id, file_name,
       count(*) FILTER (reason IS NULL OR reason = 'duplicate') AS accepted,
       count(*) FILTER (reason = 'unknown_datasheet') AS unknown_datasheet,
       count(*) FILTER (reason = 'unknown_target') AS unknown_target
FROM raw_links LEFT JOIN rejected_rows USING (file_name, row_id, snapshot_id)
WHERE file_name SIMILAR TO 'Datasheets_(stratagems|enhancements|detachment_abilities|leader)[.]csv'
GROUP BY ALL
