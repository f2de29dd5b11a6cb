"""Batch jobs. The caller supplies the tables, topics and databases."""
