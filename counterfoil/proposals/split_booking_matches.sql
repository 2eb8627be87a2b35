WITH stems AS (
    SELECT *, regexp_replace(number, '/[^/]*$', '') AS stem
    FROM open_invoices WHERE feed = 'ledger' AND contains(number, '/')
), parts AS (
    SELECT *, count(*) OVER whole AS part_count, sum(total) OVER whole AS parts_total
    FROM stems WHERE stem <> ''
    WINDOW whole AS (PARTITION BY gstin, invoice_date, stem)
)
SELECT l.row_id AS entry_id, p.row_id AS line_id, part_count, parts_total, p.total AS portal_total
FROM parts l JOIN open_invoices p ON p.gstin = l.gstin AND p.invoice_date = l.invoice_date AND p.number = l.stem
WHERE p.feed = 'portal' AND part_count >= 2 AND abs(parts_total - p.total) <= part_count
