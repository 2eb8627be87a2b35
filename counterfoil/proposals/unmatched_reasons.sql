WITH o AS (SELECT * REPLACE (nullif(nullif(number, ''), 'None') AS number) FROM open_invoices)
SELECT feed, row_id, gstin, total,
       CASE WHEN EXISTS (SELECT 1 FROM clean_rows x WHERE x.feed <> i.feed AND x.gstin = i.gstin AND x.number = i.number
                         AND x.invoice_date = i.invoice_date AND x.total = i.total) THEN 'lost_in_dedup'
            WHEN EXISTS (SELECT 1 FROM o x WHERE x.feed <> i.feed AND x.gstin = i.gstin AND x.number = i.number
                         AND x.invoice_date = i.invoice_date) THEN 'amount'
            WHEN EXISTS (SELECT 1 FROM o x WHERE x.feed <> i.feed AND x.gstin = i.gstin AND x.number = i.number
                         AND x.total = i.total) THEN 'date'
            WHEN EXISTS (SELECT 1 FROM o x WHERE x.feed <> i.feed AND x.gstin = i.gstin AND x.number = i.number)
                         THEN 'date_and_amount'
            WHEN EXISTS (SELECT 1 FROM o x WHERE x.feed <> i.feed AND x.gstin = i.gstin
                         AND x.invoice_date = i.invoice_date AND x.total = i.total) THEN 'number'
            WHEN EXISTS (SELECT 1 FROM o x WHERE x.feed <> i.feed AND x.number = i.number
                         AND x.invoice_date = i.invoice_date AND x.total = i.total) THEN 'tax_id'
            WHEN EXISTS (SELECT 1 FROM clean_rows x WHERE x.feed <> i.feed AND x.gstin = i.gstin) THEN 'missing'
            ELSE 'supplier_absent' END AS reason
FROM o i
