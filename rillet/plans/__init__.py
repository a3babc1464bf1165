"""Batch jobs per domain; every query function takes (spark, base_dir)."""
