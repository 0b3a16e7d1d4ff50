-- Each row of a relation named responses, with its header names, data lines and status.
SELECT * EXCLUDE (lines), lines[1] AS names, lines[2:] AS records,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'unavailable'
            WHEN body IS NULL OR NOT list_has_all(names, ['REGION', 'SETTLEMENTDATE'])
              OR list_max([len(line) FOR line IN lines]) > len(names) THEN 'unreadable'
            ELSE 'loaded' END AS status
FROM (
    SELECT *, list_transform(
        list_filter(
            string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
            lambda line, number: number = 1 OR line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1),
            lambda field: if(regexp_full_match(field, '"(?:[^"]|"")*"'),
                             replace(field[2:-2], '""', '"'), field))) AS lines
    FROM responses
)
