"""Lightweight models of fleet behaviour, fitted using aggregations."""
