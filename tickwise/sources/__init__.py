"""Readers of the landed tables and writers of job results."""
