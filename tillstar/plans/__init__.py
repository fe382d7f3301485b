"""Composed jobs: loads, reports, quality checks and monitoring."""
