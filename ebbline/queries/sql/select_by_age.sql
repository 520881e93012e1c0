SELECT * FROM error_log WHERE resolved_on::TIMESTAMP < TIMESTAMP '2024-10-02 12:00:00'
