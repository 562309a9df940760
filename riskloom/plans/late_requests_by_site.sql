-- Per sending site: distinct requests, those with a client time, those over an hour late,
-- those whose client clock is ahead of the server, and the largest delay in whole seconds.
WITH distinct_requests AS (
    SELECT request_id,
           any_value(site_id) AS site_id,
           any_value(submitted_at) AS submitted_at,
           any_value(received_at) AS received_at
    FROM assessment_requests
    GROUP BY request_id
), delays AS (
    SELECT site_id, submitted_at, date_diff('microsecond', submitted_at, received_at) AS delay_us
    FROM distinct_requests
)
SELECT site_id,
       count(*) AS requests,
       count(submitted_at) AS with_client_time,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       count(*) FILTER (WHERE delay_us < 0) AS clock_ahead,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM delays
GROUP BY site_id
