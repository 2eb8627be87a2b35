SELECT l.entry_id, p.line_id, by_unpadded, by_first_segment, by_last_segment, by_contains, by_digit_prefix, is_match,
       coalesce(l.number <> '' AND p.number <> '' AND (
           by_first_segment OR by_digit_prefix OR contains(l.number, p.number)
           OR ltrim(regexp_replace(l.number, '^[^/]*/', ''), '0') = ltrim(regexp_replace(p.number, '^[^/]*/', ''), '0')
       ), false) AS review_agrees
FROM dedup_ledger l
JOIN dedup_portal p USING (gstin, invoice_date, total)
JOIN number_verdicts v ON v.entry_id = l.entry_id AND v.line_id = p.line_id
