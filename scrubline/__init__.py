"""scrubline: Spark jobs for cleaning business records and preparing versioned reference data.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions that
compose with ``DataFrame.transform``:

* ``scrubline.sources``   - declared schemas, readers and writers for the input tables.
* ``scrubline.functions`` - column expressions (label cleaning, JSON compaction, dates,
  string similarity, keyed hashing and encryption).
* ``scrubline.operators`` - table operators (copy removal, key repair, fuzzy matching,
  list explosion, profiling, dimensions, quality rules, lake layouts, graph components).
* ``scrubline.plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``scrubline.streaming`` - Structured Streaming ingestion of the business feed.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (the similarity scorer, per-group replays) is
# shipped with the task by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
