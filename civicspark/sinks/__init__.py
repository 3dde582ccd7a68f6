"""Sinks that write results to a warehouse folder, bulk-load files or a database."""
