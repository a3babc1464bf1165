"""Reusable DataFrame operators: unpivot, latest version, merge logs, statistics,
positions and running totals, two-phase fold, batch-wise Python functions."""
