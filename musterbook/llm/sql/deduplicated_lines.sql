WITH texts AS (
  SELECT doc_id, text, CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines FROM documents
), numbered AS (
  SELECT doc_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM texts
), passages AS (
  SELECT *, line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS passage
  FROM numbered WINDOW own AS (PARTITION BY doc_id ORDER BY line_no)
), repeats AS (
  SELECT *, regexp_matches(coalesce(passage, ''), '[^\x20\x09-\x0D]')
    AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, line_no) > 1 AS is_later
  FROM passages
), marked AS (
  SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 2 PRECEDING) AS is_removed FROM repeats
), runs AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS run FROM marked WHERE is_removed
), spans AS (
  SELECT doc_id, count(*) AS n_lines, {'start': min(line_no)::INT, 'end': max(line_no)::INT + 1} AS span
  FROM runs GROUP BY doc_id, run
), cuts AS (
  SELECT doc_id, sum(n_lines)::BIGINT AS n_removed, list(span ORDER BY span) AS removed FROM spans GROUP BY doc_id
), remainders AS (
  SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS remainder FROM marked WHERE NOT is_removed GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(remainder, '') END AS text, len(lines) AS n_lines,
  coalesce(n_removed, 0) AS n_removed, coalesce(removed, []) AS removed
FROM texts LEFT JOIN cuts USING (doc_id) LEFT JOIN remainders USING (doc_id)
