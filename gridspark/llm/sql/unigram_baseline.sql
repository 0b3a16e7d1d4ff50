-- The table `held_out` lists the documents that are kept out of training.
WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out) AS held_out, unnest(list_append(words, ' ')) AS token
    FROM (${lower_case_words})
),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
