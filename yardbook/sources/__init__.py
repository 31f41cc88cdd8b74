"""Readers and writers: the only code that depends on the storage layout of tables."""
