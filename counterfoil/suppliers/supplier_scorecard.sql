SELECT gstin, count(*) FILTER (feed = 'ledger') AS ledger_invoices,
       count(*) FILTER (feed = 'portal') AS portal_invoices,
       avg((pair_count > 0)::DOUBLE) FILTER (feed = 'ledger') AS match_rate,
       coalesce(sum(total) FILTER (feed = 'ledger' AND pair_count = 0), 0) AS open_ledger_total,
       coalesce(sum(total) FILTER (feed = 'portal' AND pair_count = 0), 0) AS open_portal_total,
       median((received_day - invoice_date)::DOUBLE) FILTER (feed = 'portal') AS median_delay
FROM invoices GROUP BY gstin
