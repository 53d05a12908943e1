measure_texts AS (
    SELECT *, unnest(sensordatavalues).value_type AS value_type, unnest(sensordatavalues).value AS value_text,
        generate_subscripts(sensordatavalues, 1)::INT AS measure_no
    FROM readings
),
measure_values AS (
    SELECT *,
        regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_decimal,
        CASE WHEN is_decimal AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE) END AS number,
        CASE WHEN is_decimal OR regexp_full_match(value_text, '(?i)nan|[+-]?inf(inity)?')
            THEN try_cast(value_text AS FLOAT) END AS float32
    FROM measure_texts
),
measures AS (
    SELECT m.*, CASE WHEN m.value_type IN ('P1', 'P2') AND float32 IS NOT NULL THEN coalesce(b.aqi, 10) END AS aqi
    FROM measure_values m
    LEFT JOIN aqi_bands b ON b.value_type = m.value_type AND float32 BETWEEN b.lo AND b.hi
)
