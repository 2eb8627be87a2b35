-- Each rule's verdict on every two readable rows of one supplier that are within a week and five units.
WITH reach AS MATERIALIZED (
    SELECT *, invoice_date + unnest(range(-7, 8))::INT AS nearby_date FROM clean_ledger_entries
), candidates AS MATERIALIZED (
    SELECT l.entry_id, p.line_id, l.gstin, l.total, l.total - p.total AS amount_gap,
           l.invoice_date - p.invoice_date AS day_gap, l.number AS t, p.number AS g,
           l.received_at AS ledger_received_at, p.received_at AS portal_received_at
    FROM reach l JOIN clean_portal_lines p ON p.gstin = l.gstin AND p.invoice_date = l.nearby_date
    WHERE abs(l.total - p.total) <= 5
)
SELECT * EXCLUDE (t, g), t AS ledger_number, g AS portal_number,
       ltrim(t, '0') = ltrim(g, '0') AS by_unpadded,
       ltrim(split_part(t, '/', 1), '0') = ltrim(split_part(g, '/', 1), '0') AS by_first_segment,
       ltrim(split_part(t, '/', -1), '0') = ltrim(split_part(g, '/', -1), '0') AS by_last_segment,
       t LIKE '%' || g || '%' ESCAPE '\' AS by_contains,
       starts_with(t, nullif(regexp_extract(g, '[0-9]+'), '')) AS by_digit_prefix,
       (by_unpadded OR by_first_segment OR by_last_segment OR by_contains OR by_digit_prefix) IS TRUE AS is_match
FROM candidates
