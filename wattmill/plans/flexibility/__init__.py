"""Demand response: site load curtailment and battery dispatch."""
