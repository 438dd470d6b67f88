"""DataFrame operators: selections, joins, pivots, rankings and plans."""
