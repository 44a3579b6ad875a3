"""Batch queries over the topic, the stores and the landed responses."""
