SELECT ingested_at, count(*) AS responses, count(*) FILTER (status = 'http_error') AS http_errors,
       count(*) FILTER (status NOT IN ('ok', 'http_error')) AS bad_payloads,
       (http_errors + bad_payloads) / responses AS failure_share, failure_share > 0 AS alert
FROM {payload_validation}
GROUP BY ingested_at
