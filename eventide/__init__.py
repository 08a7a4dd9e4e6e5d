"""eventide: clickstream and water-level sensor analytics on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators
(``eventide.operators``), typed readers and writers (``eventide.sources``,
``eventide.sinks``), column expressions (``eventide.functions``), named
jobs over the standard tables (``eventide.plans``) and Structured
Streaming forms of the stateful jobs (``eventide.streaming``).
"""

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (pandas folds, stateful
# processors) are shipped with the task by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from eventide.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
