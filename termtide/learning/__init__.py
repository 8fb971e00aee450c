"""Iterative jobs on corpus vectors: themes, clusters, topics, learned and propagated relevance."""
