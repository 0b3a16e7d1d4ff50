CASE WHEN regexp_full_match(settlementdate, '\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?')
      AND settlementdate NOT LIKE '0000%'
     THEN try_strptime(settlementdate, '%Y/%m/%d %H:%M:%S') END
