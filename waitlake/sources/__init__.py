"""Readers and writers for the tables and files used by the jobs."""
