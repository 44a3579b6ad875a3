-- uses: parsed_messages
WITH leads AS (
    SELECT producer_id,
           floor((epoch_us(event_time) - epoch_us(arrived)) / 6e7 + 0.5)::BIGINT AS minutes,
           quantile_disc(minutes, 0.5) OVER (PARTITION BY producer_id) AS measured_minutes
    FROM parsed_messages
    WHERE producer_id IS NOT NULL AND event_time IS NOT NULL AND NOT zoned
)
SELECT producer_id, host_name, count(*) AS message_count, measured_minutes,
       count(*) FILTER (abs(minutes - measured_minutes) <= 1) / count(*) AS agreeing_share,
       clock_offset_minutes AS recorded_minutes,
       CASE WHEN clock_offset_minutes IS NULL THEN 'unrecorded'
            WHEN abs(clock_offset_minutes - measured_minutes) <= 1 THEN 'confirmed'
            ELSE 'contradicted' END AS status
FROM leads LEFT JOIN producers USING (producer_id)
GROUP BY producer_id, host_name, measured_minutes, clock_offset_minutes
