"""Dashboard queries: summaries, trends, filter options and exports."""
