-- Distinct clicks per user.
SELECT name, count(DISTINCT seq) AS visits FROM click_events WHERE name IS NOT NULL GROUP BY name
