"""Data I/O: declared schemas, CSV ingestion, table storage, the catalog and scratch space."""
