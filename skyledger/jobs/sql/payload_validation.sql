SELECT response_id, city, ingested_at, status, if(status = 'ok', len(dates), NULL)::INT AS day_count
FROM {decoded_responses}
