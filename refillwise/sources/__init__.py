"""Table schemas, loaders, CSV ingest and the table store."""
