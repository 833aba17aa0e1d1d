-- The streamed history is that of a backfill.
-- uses: history_backfill
SELECT * FROM history_backfill
