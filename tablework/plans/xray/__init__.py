"""Chest X-ray pipeline: image conversion, pixel store, manifest, evaluation and a multi-label network."""
