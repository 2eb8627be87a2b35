WITH named AS (
    SELECT gstin, supplier, received_at, entry_id, count(*) OVER (PARTITION BY gstin, supplier) AS uses
    FROM typed_entries WHERE gstin NOT IN ('', 'None') AND supplier NOT IN ('', 'None')
)
SELECT gstin, first(supplier ORDER BY uses DESC, supplier) AS main_name, max(uses) AS main_count,
       first(supplier ORDER BY received_at DESC, entry_id DESC) AS latest_name,
       count(DISTINCT supplier) AS spellings, count(*) AS entry_count
FROM named GROUP BY gstin
