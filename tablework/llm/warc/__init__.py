"""Web archives (WARC) with an index for random access. The entry points are in :mod:`.archives`."""
