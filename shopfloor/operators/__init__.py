"""Reusable DataFrame operators: rollups, ranking, keys, itemsets, forecasts."""
