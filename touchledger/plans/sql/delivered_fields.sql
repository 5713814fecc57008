-- The data lines of the delivered files, each once, split into fields; null where the quoting is broken.
WITH lines AS (
    SELECT DISTINCT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM landing_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, target,
    if(
        array_to_string(written, ',') = line_text,
        [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN written],
        NULL
    ) AS fields
FROM lines
