"""Queries over landed report files: extraction, validation and ingestion."""
