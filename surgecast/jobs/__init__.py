"""Batch jobs that write tables and models."""
