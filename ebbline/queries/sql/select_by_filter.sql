SELECT * FROM batch_log WHERE stage = 2 AND status = 'Processed'
