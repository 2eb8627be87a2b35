-- The current version of each booked invoice.
SELECT * FROM clean_ledger_entries
QUALIFY row_number() OVER (PARTITION BY gstin, invoice_number ORDER BY received_at DESC, entry_id DESC) = 1
