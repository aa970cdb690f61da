"""Near-duplicate detection using Order MinHash and banded alignment. See :mod:`.classes` for the entry points."""
