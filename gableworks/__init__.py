"""Spark jobs that turn building footprints and aerial point clouds into 3D city models."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so they are serialised with each task. Executors then
# need NumPy and PyArrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
