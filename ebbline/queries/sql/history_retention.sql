SELECT if(h.valid_to < TIMESTAMP '2024-10-02 12:00:00', 'archive', 'live') AS tier,
-- include version_columns
FROM policy_history h
WHERE h.valid_to >= TIMESTAMP '2024-01-01 12:00:00'
