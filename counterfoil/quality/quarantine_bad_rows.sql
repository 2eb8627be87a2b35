WITH fields AS (
    SELECT 'portal' AS feed, line_id AS row_id,
           unnest(['date', 'value']) AS field_name, unnest([r.date, r.value]) AS raw_text,
           unnest([t.invoice_date IS NULL, t.total IS NULL]) AS is_bad
    FROM portal_lines r JOIN typed_lines t USING (line_id)
    UNION ALL
    SELECT 'ledger', entry_id,
           unnest(['date', 'value', 'gross_total']), unnest([r.date, r.value, r.gross_total]),
           unnest([t.invoice_date IS NULL, t.net IS NULL, t.total IS NULL])
    FROM ledger_entries r JOIN typed_entries t USING (entry_id)
)
SELECT feed, row_id, field_name, raw_text,
       CASE WHEN regexp_matches(raw_text, '[^\t-\r\x{85}\p{Z}]') THEN 'malformed' ELSE 'missing' END AS reason
FROM fields WHERE is_bad
