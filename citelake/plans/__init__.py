"""Jobs that read and write a warehouse: ingestion, builds, end-to-end refresh and maintenance."""
