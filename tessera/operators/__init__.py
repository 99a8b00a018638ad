"""DataFrame-to-DataFrame operators: word counts, ranking and dense ids,
keyed-table merges, wide-column cells, relational checks and the surface for
caller-supplied functions."""
