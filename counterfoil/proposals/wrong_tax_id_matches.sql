WITH o AS (
    SELECT *, ltrim(number, '0') AS unpadded,
           translate(gstin, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM open_invoices
)
SELECT l.row_id AS entry_id, p.row_id AS line_id, l.gstin AS ledger_gstin, p.gstin AS portal_gstin,
       CASE WHEN l.gstin IN ('', 'None') OR p.gstin IN ('', 'None') THEN 'missing'
            WHEN l.capitals = p.capitals THEN 'case'
            WHEN length(l.gstin) = 15 AND length(p.gstin) = 15 AND l.gstin[3:12] = p.gstin[3:12] THEN 'same_holder'
            ELSE 'other' END AS cause
FROM o l JOIN o p USING (invoice_date, total, unpadded)
WHERE l.feed = 'ledger' AND p.feed = 'portal' AND l.gstin <> p.gstin AND unpadded NOT IN ('', 'None')
