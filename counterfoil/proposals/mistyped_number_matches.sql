WITH o AS (
    SELECT *, nullif(upper(regexp_replace(number, '[^A-Za-z0-9]', '', 'g')), '') AS folded
    FROM open_invoices WHERE number <> 'None'
), candidates AS (
    SELECT l.row_id AS entry_id, p.row_id AS line_id, levenshtein(l.folded, p.folded) AS edits,
           l.invoice_date - p.invoice_date AS day_gap
    FROM o l JOIN o p USING (gstin, total)
    WHERE l.feed = 'ledger' AND p.feed = 'portal'
)
SELECT * FROM candidates WHERE edits <= 2 AND abs(day_gap) <= 31
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY edits, abs(day_gap), line_id) = 1
