"""Journal pipelines: entry and attachment ingestion, and list and detail views."""
