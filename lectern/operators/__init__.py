"""DataFrame-to-DataFrame operators of the ingestion and retrieval workload."""
