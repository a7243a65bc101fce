"""Batch jobs that combine operators with stored tables. Table locations are passed as arguments."""
