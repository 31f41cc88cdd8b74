"""Queries that import, export, compact and audit the price history."""
