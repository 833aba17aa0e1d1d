-- The three runs: their number, their time, and the delivery time before which they see rows.
SELECT *
FROM (
    VALUES (1, TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01'),
           (2, TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01'),
           (3, TIMESTAMP '2026-02-01', TIMESTAMP 'infinity')
) AS schedule(run_no, run_time, cutoff)
