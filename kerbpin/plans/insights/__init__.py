"""Ticket analytics jobs: dashboard aggregates, approximate statistics and ML models."""
