-- Each distinct request's high and medium risk cuts: the override text, trimmed, when it reads
-- entirely as a finite decimal number, else the defaults 0.834748387336731 and 0.35.
WITH distinct_requests AS (
    SELECT request_id,
           regexp_replace(any_value(threshold_high), '^\s+|\s+$', '', 'g') AS high_text,
           regexp_replace(any_value(threshold_medium), '^\s+|\s+$', '', 'g') AS medium_text
    FROM assessment_requests
    GROUP BY request_id
), parsed AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(high_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(high_text AS DOUBLE))
                THEN TRY_CAST(high_text AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(medium_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(medium_text AS DOUBLE))
                THEN TRY_CAST(medium_text AS DOUBLE) END AS medium
    FROM distinct_requests
)
SELECT request_id,
       coalesce(high, 0.834748387336731) AS threshold_high,
       coalesce(medium, 0.35) AS threshold_medium,
       CASE WHEN high IS NULL THEN 'default' ELSE 'override' END AS source_high,
       CASE WHEN medium IS NULL THEN 'default' ELSE 'override' END AS source_medium
FROM parsed
