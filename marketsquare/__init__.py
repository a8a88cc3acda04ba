"""Price-series and city complaint-log analytics on Apache Spark.

The packages are layered, each depending on those listed above it:

* ``functions``: column expressions (parsing, calendar, returns, display).
* ``operators``: skew-resistant DataFrame operators.
* ``storage`` and ``sources``: atomically published outputs, typed tables and CSV directories.
* ``prices``, ``quotes``, ``complaints`` and ``models``: analyses written as DataFrame transformations.
* ``plans`` and ``streaming``: batch and streaming jobs that read input directories and maintain outputs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
