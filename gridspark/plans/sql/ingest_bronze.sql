WITH lookback AS (SELECT 60 AS days), files AS (${lookback_files})
${bronze_of_files}
