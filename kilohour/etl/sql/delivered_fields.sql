-- Every data line of the delivered files, with its fields and its file's header.
WITH lines AS (
    SELECT file_id, market_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (
        SELECT *, [l FOR l IN regexp_split_to_array(csv_text, '\r?\n') IF trim(l, ' ') <> ''] AS lines
        FROM csv_files
    )
), split AS (
    SELECT * EXCLUDE (line), [
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', ' *("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
)
SELECT body.*, head.fields AS header, len(body.fields) > len(head.fields) AS is_overlong
FROM split AS body
JOIN split AS head ON head.file_id = body.file_id AND head.line_no = 0
WHERE body.line_no > 0
