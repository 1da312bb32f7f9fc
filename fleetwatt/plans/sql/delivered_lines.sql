-- The fields of every non-empty line. The header has record_no 0.
WITH files AS (
    SELECT file_id,
           list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines
    FROM observation_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM files
)
SELECT file_id, record_no,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM lines
