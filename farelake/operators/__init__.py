"""DataFrame transforms: filters, projections, dedup, joins, ordering, quality."""
