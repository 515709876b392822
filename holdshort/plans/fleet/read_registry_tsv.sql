-- The four unquoted fields of every well-formed register record.
WITH split AS (
    SELECT line_id, regexp_full_match(line_text || chr(9), '(("([^"]|"")*"|[^"\t\r\n]*)\t){4}') AS well_formed,
        if(well_formed, regexp_extract_all(line_text || chr(9), '("([^"]|"")*"|[^"\t\r\n]*)\t', 1), []) AS raw
    FROM registry_lines
    WHERE line_no <> 1
), unquoted AS (
    SELECT *, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN raw] AS fields
    FROM split
)
SELECT line_id, well_formed, fields[1] AS icao24, fields[2] AS typecode, fields[3] AS operatoricao, fields[4] AS built
FROM unquoted
