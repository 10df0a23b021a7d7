"""Composed jobs and query entry points taking (spark, folder)."""
