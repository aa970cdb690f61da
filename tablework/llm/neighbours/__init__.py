"""Approximate nearest neighbour search by cosine similarity, using learned partitions. See :mod:`.search` for the API."""
