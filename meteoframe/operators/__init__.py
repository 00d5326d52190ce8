"""Reusable DataFrame operators: summaries, joins, runs, ranks and merges."""
