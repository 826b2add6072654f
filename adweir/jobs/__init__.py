"""Batch jobs that write to a store or a database."""
