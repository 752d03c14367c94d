-- Every line of the exports, with its file's header and, if it is a good record, its cells.
WITH cut AS (
    SELECT line_id, file_id, source, line_no,
        DATE '1970-01-01' + CAST(floor((epoch(modified_at) + 10800) / 86400) AS INT) AS export_day,
        CASE WHEN line_no = 0 THEN ltrim(line_text, chr(65279)) ELSE line_text END AS text,
        CASE WHEN regexp_full_match(text, '"([^"]|"")*"(;"([^"]|"")*")*')
             THEN [replace(c[2:-2], '""', '"') FOR c IN regexp_extract_all(text, '"(?:[^"]|"")*"')]
        END AS parts
    FROM export_lines
)
SELECT r.line_id, r.file_id, r.source, r.line_no, r.export_day, h.parts AS header,
    CASE WHEN r.line_no > 0 AND len(r.parts) = len(h.parts) THEN r.parts END AS cells
FROM cut r LEFT JOIN (SELECT * FROM cut WHERE line_no = 0) h USING (file_id)
