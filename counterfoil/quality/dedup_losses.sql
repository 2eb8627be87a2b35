SELECT r.feed, r.row_id, r.gstin, r.total, s.row_id AS survivor_id,
       CASE WHEN r.gstin <> s.gstin THEN 'other_supplier'
            WHEN r.invoice_date <> s.invoice_date OR r.total <> s.total THEN 'conflict'
            ELSE 'repeat' END AS cause
FROM clean_rows r JOIN invoices s USING (feed, invoice_number)
WHERE r.row_id <> s.row_id
