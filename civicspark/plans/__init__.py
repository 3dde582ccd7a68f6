"""Import pipelines and reports, organised by domain.

In each domain package, ``jobs`` contains the entry points that write to a warehouse, ``queries`` runs everything
against the tables in a data directory, and the other modules contain plain DataFrame transformations.
"""
