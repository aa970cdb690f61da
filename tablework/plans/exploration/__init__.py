"""Exploratory analysis of numeric and categorical data: statistics, correlations, projections and segmentation."""
