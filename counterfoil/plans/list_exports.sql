SELECT 'portal' AS feed, file_path, octet_length(content) AS size_bytes
FROM portal_files
WHERE ends_with(file_path, '.csv') AND NOT starts_with(file_path, '~') AND NOT contains(file_path, '/')
UNION ALL
SELECT 'ledger', file_path, octet_length(content)
FROM ledger_files
WHERE ends_with(file_path, '.xlsx') AND NOT starts_with(file_path, '~') AND NOT contains(file_path, '/')
