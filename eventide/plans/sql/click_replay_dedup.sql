-- Each delivered click once.
SELECT DISTINCT seq, name, url, ts_ms, arrival_ts FROM click_events
