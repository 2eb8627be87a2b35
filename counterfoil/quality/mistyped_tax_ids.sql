WITH candidates AS (
    SELECT f.gstin, f.portal_rows + f.ledger_rows AS row_count,
           v.gstin AS proposed_gstin, v.portal_rows + v.ledger_rows AS uses,
           levenshtein(upper(regexp_replace(f.gstin, '[^A-Za-z0-9]', '', 'g')), v.gstin) AS edits
    FROM tax_id_check f JOIN tax_id_check v ON f.status IN ('bad_shape', 'bad_check') AND v.status = 'valid'
)
SELECT gstin, row_count, proposed_gstin, edits, count(*) OVER (PARTITION BY gstin) AS candidate_count
FROM candidates WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY gstin ORDER BY edits, uses DESC, proposed_gstin) = 1
