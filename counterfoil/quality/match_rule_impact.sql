WITH rules(place, rule_name) AS (
    VALUES (1, 'unpadded'), (2, 'first_segment'), (3, 'last_segment'), (4, 'contains'), (5, 'digit_prefix')
), judged AS (
    SELECT entry_id, total, unnest(range(1, 6)) AS place,
           [by_unpadded, by_first_segment, by_last_segment, by_contains, by_digit_prefix IS TRUE]::INT[] AS holds
    FROM matched_pairs
), per_invoice AS (
    SELECT place, entry_id, total, count(*) AS pairs, count(*) FILTER (holds[place] = 1) AS accepted,
           count(*) FILTER (holds[place] = 1 AND list_sum(holds) = 1) AS sole
    FROM judged GROUP BY place, entry_id, total
)
SELECT rule_name, coalesce(sum(accepted), 0)::BIGINT AS pairs_accepted, coalesce(sum(sole), 0)::BIGINT AS pairs_sole,
       count(*) FILTER (sole = pairs) AS invoices_lost, coalesce(sum(total) FILTER (sole = pairs), 0) AS total_lost
FROM rules LEFT JOIN per_invoice USING (place)
GROUP BY rule_name
