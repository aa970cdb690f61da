"""Gym members: data profiling, statistics, charts, dataset splits and preprocessing."""
