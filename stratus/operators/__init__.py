"""DataFrame-to-DataFrame operators of the collect, ingest, check and report jobs."""
