"""Readers of raw exports and writers of published tables and CSV exports."""
