WITH unchecked AS ${flat_feed}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
       count(*) FILTER (len(missing) > 0) AS incomplete_count,
       count(*) FILTER (len(out_of_range) > 0) AS out_of_range_count, bool_and(is_valid) AS passed
FROM ${readings_with_faults}
GROUP BY ALL
