"""Analyses of a bank's storage nodes: customer assignments, dwell times and node load."""
