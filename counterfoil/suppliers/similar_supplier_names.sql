WITH names AS (
    SELECT DISTINCT upper(regexp_replace(supplier, '[^A-Za-z0-9]', '', 'g')) AS name FROM ledger_entries
), grams AS (
    SELECT DISTINCT name, unnest([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS gram
    FROM names WHERE length(name) >= 5
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size FROM grams
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.75
