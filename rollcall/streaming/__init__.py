"""Streaming jobs. Each ``start_*`` function starts a job and returns its streaming query."""
