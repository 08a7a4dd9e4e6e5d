"""DataFrame -> DataFrame operators: prefix scans, event-time routing, windows, joins, ranking, changelogs, folds."""
