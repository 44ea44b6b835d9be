-- The non-empty lines of files, with every field read as a time and as a number.
lines AS (
    SELECT *,
        string_split(line_text, ',') AS fields,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(field AS TIMESTAMPTZ) END) AS times,
        list_transform(fields, lambda field: CASE
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE) END) AS numbers
    FROM (
        SELECT file_path, symbol, modified_at, unnest(texts) AS line_text, generate_subscripts(texts, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS texts FROM files)
    )
    WHERE line_text <> ''
)
