"""Brute-force reference implementations of the jobs, using plain loops and sharing no code with the library."""
