"""Readers for the stored tables and for each input format."""
