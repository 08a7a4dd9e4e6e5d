-- Messages routed by the latest control rule before them.
WITH d AS (SELECT seq, value FROM click_messages WHERE value IS NOT NULL)
SELECT d.seq, d.value, CASE r.rule WHEN '1' THEN 'add' WHEN '2' THEN 'subtract' END AS action
FROM d ASOF LEFT JOIN rule_updates r ON d.seq > r.seq
WHERE r.rule IN ('1', '2')
