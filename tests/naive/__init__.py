"""Brute-force reference implementations of the jobs in pure Python, sharing no code with the library."""
