WITH refs AS (
    SELECT line_id, nullif(regexp_replace(original_number, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS named
    FROM portal_note_refs
), papers AS (
    SELECT gstin, number, last(total ORDER BY received_at, line_id) AS total,
           last(invoice_type ORDER BY received_at, line_id) AS type,
           last(named ORDER BY received_at, line_id) FILTER (named IS NOT NULL) AS original
    FROM typed_lines LEFT JOIN refs USING (line_id)
    WHERE invoice_date IS NOT NULL AND total IS NOT NULL
    GROUP BY gstin, number
), originals AS (SELECT * FROM papers WHERE type NOT IN ('C', 'D')
), notes AS (SELECT * FROM papers WHERE type IN ('C', 'D'))
SELECT i.gstin, i.number, 'invoice' AS kind, i.total, count(n.number) AS note_count,
       coalesce(sum(n.total) FILTER (n.type = 'C'), 0) AS credit_total,
       coalesce(sum(n.total) FILTER (n.type = 'D'), 0) AS debit_total,
       i.total + credit_total + debit_total AS net_total
FROM originals i LEFT JOIN notes n ON n.gstin = i.gstin AND n.original = i.number
GROUP BY i.gstin, i.number, i.total
UNION ALL
SELECT gstin, number, 'orphan_note', total, 0, 0, 0, total
FROM notes n ANTI JOIN originals i ON n.gstin = i.gstin AND n.original = i.number
