"""Structured Streaming utilities: triggers, topics and table replay."""
