"""Jobs: batch ingest, dimension and mart refreshes, interval maintenance, merges."""
