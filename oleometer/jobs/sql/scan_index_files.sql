WITH lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS lines FROM index_files)
), split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)[1:6],
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM lines
    WHERE line_no > 4
), typed AS (
    SELECT *, list_transform(fields, lambda field:
        CASE WHEN NOT contains(field, '_') AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
    ) AS numbers
    FROM split
    WHERE list_count(fields) > 0
)
SELECT file_id, line_no, fields[1] AS date_str,
    CASE WHEN regexp_full_match(fields[1], '\d{4}-\d{2}') THEN try_cast(fields[1] || '-01' AS DATE) END AS month_date,
    numbers[2] AS food_price_index, numbers[3] AS meat, numbers[4] AS dairy, numbers[5] AS cereals, numbers[6] AS oils
FROM typed
