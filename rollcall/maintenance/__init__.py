"""Batch jobs that repair, rebuild and export the user store and the count store."""
