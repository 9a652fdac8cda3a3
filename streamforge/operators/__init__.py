"""Operators: windows, de-duplication, joins, keyed tables, topic statistics, routing."""
