WITH changes AS (
    SELECT DISTINCT * FROM ledger_corrections WHERE change_type IN ('upsert', 'delete')
), versions AS (
    SELECT entry_id, row_number() OVER (PARTITION BY entry_id ORDER BY changed_at, change_id) AS version_no,
           change_type, changed_at AS valid_from,
           CASE change_type WHEN 'upsert'
                THEN [date, particulars, supplier, invoice_number, gstin, value, gross_total] END AS texts
    FROM changes
    UNION ALL
    SELECT entry_id, 0, 'original', NULL, [date, particulars, supplier, invoice_number, gstin, value, gross_total]
    FROM ledger_entries SEMI JOIN changes USING (entry_id)
), linked AS (
    SELECT *, lead(valid_from) OVER entry AS valid_to, lag(texts) OVER entry AS previous
    FROM versions WINDOW entry AS (PARTITION BY entry_id ORDER BY version_no)
)
SELECT entry_id, version_no, change_type, valid_from, valid_to, texts[4] AS invoice_number, texts[7] AS gross_total,
       len([i FOR i IN range(1, 8) IF texts[i] IS DISTINCT FROM previous[i]]) AS fields_changed
FROM linked
