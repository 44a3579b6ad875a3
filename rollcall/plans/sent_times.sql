-- uses: response_results
SELECT response_id, event_time,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text
FROM response_results
WHERE published
