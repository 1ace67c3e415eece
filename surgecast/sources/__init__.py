"""Readers for input tables and landing directories, and storage for job output tables."""
