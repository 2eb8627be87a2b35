WITH names AS (SELECT gstin, min(supplier) AS supplier FROM typed_entries GROUP BY gstin)
SELECT number, line_id, supplier, gstin, invoice_date, total, received_at
FROM typed_lines LEFT JOIN names USING (gstin)
WHERE invoice_date IS NOT NULL AND total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY number ORDER BY gstin, date, value, line_id) = 1
