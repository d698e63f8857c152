"""Approximate aggregations using mergeable sketches, for queries that don't need exact results."""
