WITH named AS (
    SELECT entry_id, gstin, nullif(upper(regexp_replace(nullif(supplier, 'None'), '[^A-Za-z0-9]', '', 'g')), '') AS name
    FROM typed_entries
), winners AS (
    SELECT name, gstin AS proposed_gstin, count(*) AS votes, sum(count(*)) OVER (PARTITION BY name) AS witnesses
    FROM named WHERE gstin NOT IN ('', 'None') GROUP BY name, gstin
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, gstin) = 1
)
SELECT entry_id, proposed_gstin, coalesce(votes, 0) AS votes, coalesce(witnesses, 0)::BIGINT AS witness_count
FROM named LEFT JOIN winners USING (name)
WHERE gstin IN ('', 'None')
