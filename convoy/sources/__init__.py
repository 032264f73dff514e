"""Table schemas, readers, writers and incremental-load helpers."""
