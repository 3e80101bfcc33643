"""Satellite-scene archives on Spark: cataloguing, block storage, reprojection and raster analysis."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle array kernels by value so that executors need only numpy and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
