WITH versions AS (
    SELECT * FROM clean_portal_lines WHERE number <> ''
    QUALIFY row_number() OVER (
        PARTITION BY gstin, number, invoice_date, total ORDER BY received_at DESC, line_id DESC
    ) = 1
), amended AS (
    SELECT *, count(*) OVER (PARTITION BY gstin, number) AS version_count FROM versions QUALIFY version_count > 1
)
SELECT m.entry_id, v.line_id, v.gstin, v.number, version_count, u.line_id AS current_line_id,
       u.invoice_date - v.invoice_date AS day_change, u.total - v.total AS total_change,
       CASE WHEN m.entry_id IS NULL THEN 'not_booked' WHEN u.line_id = v.line_id THEN 'current'
            ELSE 'outdated' END AS status
FROM amended v
JOIN upsert_portal_invoices u ON u.gstin = v.gstin AND u.number = v.number
LEFT JOIN current_pairs m ON m.line_id = v.line_id
QUALIFY m.entry_id IS NOT NULL
     OR u.line_id = v.line_id AND count(m.entry_id) OVER (PARTITION BY v.gstin, v.number) = 0
