"""DataFrame operators: row selection, joins, sets and graph components."""
