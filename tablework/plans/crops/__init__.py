"""Crop statistics: merge the three exports, rank crops, and aggregate by crop group and country."""
