"""Spark jobs that publish, store, count and analyse a stream of user sign-ups."""
