WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gstin ORDER BY invoice_date, feed, row_id) AS place
    FROM open_invoices WHERE gstin NOT IN ('', 'None')
)
SELECT gstin, (place + 99) // 100 AS page_no, count(*) OVER (PARTITION BY gstin) AS page_count, count(*) AS item_count,
       arg_min(number, place) AS first_number, arg_max(number, place) AS last_number,
       coalesce(sum(total) FILTER (feed = 'ledger'), 0) AS ledger_total,
       coalesce(sum(total) FILTER (feed = 'portal'), 0) AS portal_total
FROM numbered GROUP BY gstin, page_no
