"""Reusable DataFrame operators: relational steps, aggregates, table
maintenance, graph algorithms and learning helpers."""
