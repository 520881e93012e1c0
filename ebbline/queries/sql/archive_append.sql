SELECT * FROM batch_log_archv
UNION ALL BY NAME
SELECT *, TIMESTAMP '2024-12-31 12:00:00' AS archived_at
FROM batch_log
WHERE changed_at < TIMESTAMP '2024-10-02 12:00:00'
