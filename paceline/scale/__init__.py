"""Exact ordered scans, ranks, medians and connected components for groups of any size."""
