-- The count store's partial rows added up per UTC minute.
SELECT date_trunc('minute', make_timestamp(epoch_us(time_window.start))) AS minute,
       coalesce(sum(male_count), 0)::BIGINT AS male_count,
       coalesce(sum(female_count), 0)::BIGINT AS female_count,
       coalesce(sum(total_count), 0)::BIGINT AS total_count,
       count(*) AS partial_rows, make_timestamp(epoch_us(max(stored_at))) AS last_stored_at
FROM stored_counts
WHERE time_window.start IS NOT NULL
GROUP BY ALL
