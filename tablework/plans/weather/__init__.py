"""Weather: archive ingestion, trend tables, rain models and the live feed."""
