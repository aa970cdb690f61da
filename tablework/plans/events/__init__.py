"""Event analysis that treats all events as a single time series."""
