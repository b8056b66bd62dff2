"""sluice: a Spark-native intake engine for people records.

Folders of mixed CSV, JSON and XML objects (or tables holding such objects as
rows) are read into one table aligned by field name, converted to metric
units, deduplicated, filled, and loaded into a CSV export and a relational
table, in batch or incrementally with Structured Streaming.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (the XML and archive readers) are
# shipped with their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
