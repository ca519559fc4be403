"""Relational operators over conformed views: scans, aggregates, joins, windows and rankings."""
