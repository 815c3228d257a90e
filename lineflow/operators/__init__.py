"""DataFrame operators: parsers, aggregates, joins, running totals and caller-supplied logic."""
