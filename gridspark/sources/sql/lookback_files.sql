-- The newest response of each file in the lookback months.
WITH responses AS (
    SELECT * FROM (${newest_responses}) WHERE source_month IN (${lookback_months})
)
${files_of_responses}
