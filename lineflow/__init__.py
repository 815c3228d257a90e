"""lineflow: batch and streaming jobs over raw text lines, on Spark.

The package turns delimited text into typed tables, filters and counts
records, joins two keyed inputs with a chosen strategy, keeps per-key running
counts, sums, averages and caller-defined aggregates that emit a result for
every record, and routes one stream to several outputs.

Functions that run inside Python workers (state functions, caller-supplied
maps, folds and projections) are shipped by value, so executors do not need
this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
