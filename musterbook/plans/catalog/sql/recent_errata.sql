SELECT d.id AS datasheet_id, d.name, d.source_id, s.name AS source_name, s.version, s.errata_date, s.age_days
FROM load_datasheets d
JOIN (SELECT *, (max(errata_date) OVER () - errata_date)::INTEGER AS age_days FROM load_sources) s
  ON s.id = d.source_id
WHERE s.age_days <= 90
