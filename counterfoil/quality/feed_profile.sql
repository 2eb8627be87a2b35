WITH cells AS (
    SELECT 'portal' AS feed, field_name, raw
    FROM portal_lines UNPIVOT INCLUDE NULLS (raw FOR field_name IN (COLUMNS(* EXCLUDE (line_id, received_at))))
    UNION ALL
    SELECT 'ledger', field_name, raw
    FROM ledger_entries UNPIVOT INCLUDE NULLS (raw FOR field_name IN (COLUMNS(* EXCLUDE (entry_id, received_at))))
), stripped AS (
    SELECT *, nullif(regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS filled FROM cells
), tops AS (
    SELECT feed, field_name, filled AS top_value, count(*) AS top_count
    FROM stripped WHERE filled IS NOT NULL GROUP BY feed, field_name, filled
    QUALIFY row_number() OVER (PARTITION BY feed, field_name ORDER BY count(*) DESC, filled) = 1
)
SELECT feed, field_name, count(*) - count(raw) AS null_count, count(raw) - count(filled) AS blank_count,
       count(*) FILTER (filled <> raw) AS padded_count, count(DISTINCT filled) AS distinct_count,
       coalesce(max(length(filled)), 0) AS max_length, top_value, coalesce(top_count, 0) AS top_count
FROM stripped LEFT JOIN tops USING (feed, field_name)
GROUP BY feed, field_name, top_value, top_count
