"""Queries over the catalog, the ledger and the download log."""
