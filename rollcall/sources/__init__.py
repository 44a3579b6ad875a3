"""Data sources and sinks: topics, stores, committed offsets and exported tables."""
