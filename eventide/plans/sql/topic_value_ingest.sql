-- Message values, tombstones skipped.
SELECT seq, value FROM click_messages WHERE value IS NOT NULL
