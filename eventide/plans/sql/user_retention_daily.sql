-- Users of each first day that are seen again on later days.
WITH d AS (SELECT DISTINCT name, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM click_events WHERE name IS NOT NULL),
c AS (SELECT name, min(day) AS cohort_day FROM d GROUP BY name),
n AS (SELECT cohort_day, count(*) AS size FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS day_offset, count(*) AS users, count(*) / any_value(size) AS retention
FROM d JOIN c USING (name) JOIN n USING (cohort_day)
GROUP BY cohort_day, day
