"""Inverted index and search queries, implemented as joins and aggregations."""
