"""Municipal geodata and master data on Apache Spark.

``sources`` read input data, ``functions`` and ``operators`` provide reusable transformations, ``plans`` compose them
into imports and reports, ``streaming`` updates the same tables incrementally, and ``sinks`` publish them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
