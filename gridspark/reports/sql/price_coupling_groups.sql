WITH RECURSIVE pairs AS (
    SELECT settlement_month, region_a, region_b
    FROM (${shared_stamps})
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (price_a = price_b) > count(*)
),
links AS (
    SELECT settlement_month, region_a AS member, region_b AS neighbour FROM pairs
    UNION ALL SELECT settlement_month, region_b, region_a FROM pairs
),
reachable AS (
    SELECT DISTINCT settlement_month, region_id, region_id AS member FROM (${usable_rows})
    UNION
    SELECT settlement_month, region_id, neighbour
    FROM reachable JOIN links USING (settlement_month, member)
),
degrees AS (
    SELECT settlement_month, member AS region_id, count(*) AS degree FROM links GROUP BY ALL
)
SELECT settlement_month, region_id, min(member) AS group_id, count(*) AS group_size,
       coalesce(max(degree), 0) AS direct_links
FROM reachable LEFT JOIN degrees USING (settlement_month, region_id)
GROUP BY settlement_month, region_id
