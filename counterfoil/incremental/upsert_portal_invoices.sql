WITH ends AS (
    SELECT gstin, number, first(c ORDER BY received_at, line_id) AS oldest,
           last(c ORDER BY received_at, line_id) AS newest
    FROM clean_portal_lines c GROUP BY gstin, number
)
SELECT gstin, number, newest.line_id, newest.invoice_date, newest.total,
       oldest.invoice_date AS first_date, oldest.total AS first_total,
       newest.invoice_date <> oldest.invoice_date OR newest.total <> oldest.total AS amended
FROM ends
