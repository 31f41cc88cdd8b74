"""Spark jobs that build and analyse a price history from livestock saleyard reports."""
