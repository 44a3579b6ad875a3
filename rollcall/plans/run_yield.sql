-- uses: response_results
SELECT run_id, producer_id, count(*) AS response_count,
       count(*) FILTER (http_status IS NULL OR http_status NOT BETWEEN 200 AND 299)
           AS http_failures,
       count(*) FILTER (published) AS accepted_count,
       accepted_count / response_count AS accepted_share,
       min(event_time) AS first_fetch, max(event_time) AS last_fetch
FROM response_results
WHERE place = 0
GROUP BY run_id, producer_id
