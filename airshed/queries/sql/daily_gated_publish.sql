SELECT ingestion_date, count(*) AS row_count, sum(len(missing))::BIGINT AS missing_cells,
       sum(len(out_of_range))::BIGINT AS out_of_range_cells, bool_and(is_valid) AS published,
       CASE WHEN published THEN count(DISTINCT (city, country)) ELSE 0 END AS gold_rows
FROM ${history_with_faults}
GROUP BY ingestion_date
