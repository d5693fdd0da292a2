"""DataFrame-to-DataFrame operators: windows, joins, shapes, summaries, checks."""
