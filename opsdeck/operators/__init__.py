"""Reusable DataFrame operators: versions, joins, reshaping, schedules, graphs,
merges, data-quality checks and write-back."""
