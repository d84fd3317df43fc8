-- One row per record of a readable piece, with its fields and its piece's header. The header has row_no 0.
WITH tokenized AS (
    -- A token is a field with whatever ends it. The field is lazy, so a CR before LF is not part of it.
    SELECT file_id, export_id, file_name,
           regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^|\n]*?(?:\||\r?\n|$)') AS tokens,
           regexp_extract_all(content, '(?:"(?:[^"]|"")*"?)?[^|\n]*?(\||\r?\n|$)', 1) AS endings
    FROM export_files
    WHERE http_status < 400
), unfolded AS (
    -- One more empty token supplies the blank field after a delimiter at the very end of the text.
    SELECT file_id, export_id, file_name, unnest(tokens || ['']) AS token, unnest(endings || ['']) AS ending,
           generate_subscripts(tokens || [''], 1) AS token_no
    FROM tokenized
), placed AS (
    SELECT *, left(token, length(token) - length(ending)) AS field,
           count(*) FILTER (ending <> '|')
               OVER (PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM unfolded
), lines AS (
    SELECT file_id, export_id, file_name, line_no,
           list(replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '') ORDER BY token_no) AS fields
    FROM placed
    GROUP BY ALL
    HAVING count(*) > 1 OR max(field) <> ''
)
SELECT file_id, export_id, file_name, fields,
       row_number() OVER piece - 1 AS row_no, first_value(fields) OVER piece AS header
FROM lines
WINDOW piece AS (PARTITION BY file_id ORDER BY line_no)
