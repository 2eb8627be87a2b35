WITH ids AS (
    SELECT gstin, count(*) FILTER (feed = 'portal') AS portal_rows, count(*) FILTER (feed = 'ledger') AS ledger_rows,
           [(instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', gstin[i]) - 1) * (2 - i % 2)
            FOR i IN range(1, 16)] AS products
    FROM typed_rows GROUP BY gstin
)
SELECT gstin, portal_rows, ledger_rows,
       CASE WHEN gstin IN ('', 'None') THEN 'missing'
            WHEN NOT regexp_full_match(gstin, '[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9A-Z]Z[0-9A-Z]') THEN 'bad_shape'
            WHEN list_sum([p // 36 + p % 36 FOR p IN products]) % 36 = 0 THEN 'valid'
            ELSE 'bad_check' END AS status
FROM ids
