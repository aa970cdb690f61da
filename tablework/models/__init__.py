"""Models fitted with Spark jobs and applied as column expressions or over Arrow batches."""
