WITH deciding AS (
    SELECT * FROM ledger_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT entry_id, date, particulars, supplier, invoice_number, gstin, value, gross_total, change_id
FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT entry_id, date, particulars, supplier, invoice_number, gstin, value, gross_total, NULL
FROM ledger_entries ANTI JOIN deciding USING (entry_id)
