-- The stream rejects the same messages as the batch job.
SELECT * FROM $quarantine_messages
