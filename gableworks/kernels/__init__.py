"""Small NumPy routines that operators run inside tasks, each on a bounded piece of the data."""
