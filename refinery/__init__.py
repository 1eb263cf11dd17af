"""refinery: a PySpark engine that turns raw multilingual text into clean corpora.

Operators are DataFrame-to-DataFrame functions built from Spark expressions,
joins and aggregates; see README.md for the map of the package.

The few Python functions that run inside tasks (pandas UDFs) are pickled by
value, so executors need the usual Python dependencies (NumPy, pandas,
``regex``, ``pyahocorasick``) but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
