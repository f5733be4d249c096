"""DataFrame -> DataFrame steps of the ingest, processing and health jobs."""
