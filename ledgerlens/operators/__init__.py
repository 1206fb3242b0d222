"""Reusable DataFrame operators: analytics, ranking, governance, versions, graphs, models."""
