-- Each distinct click of a user other than 'sisi', keyed by its user.
SELECT DISTINCT seq, name AS key, 1 AS one FROM click_events WHERE name IS NOT NULL AND name <> 'sisi'
