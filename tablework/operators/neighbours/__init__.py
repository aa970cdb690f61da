"""Nearest-neighbour search: the Spark job in ``search``, partitioning in ``cells`` and per-task logic in ``tiles``."""
