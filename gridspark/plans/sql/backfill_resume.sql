WITH responses AS (${newest_responses})
SELECT source_month,
       if(bool_or(files.status = 'loaded'), 'written', 'no_data') AS status,
       count(*) FILTER (files.status = 'loaded') AS files_loaded,
       count(*) FILTER (files.status <> 'loaded') AS files_skipped,
       sum(if(files.status = 'loaded', len(records), 0))::BIGINT AS row_count,
       if(row_number() OVER (ORDER BY source_month) <= count(*) OVER () // 2, 1, 2) AS run_number
FROM (${files_of_responses}) AS files
GROUP BY source_month
