-- One row per distinct request id with its (identical) attributes and the number of deliveries.
SELECT request_id,
       any_value(site_id) AS site_id,
       any_value(channel) AS channel,
       any_value(submitted_at) AS submitted_at,
       any_value(received_at) AS received_at,
       count(*) AS deliveries
FROM assessment_requests
GROUP BY request_id
