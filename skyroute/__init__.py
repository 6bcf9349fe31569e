"""skyroute: batch and streaming analytics for keyed flight-route count tables on PySpark.

Every operator takes and returns a ``DataFrame`` or ``Column``; nothing creates a session
or collects rows to the driver.  The sub-packages are:

* ``skyroute.sources``    readers for landed CSV, JSON Lines and exported text lines, and
                          for Parquet, ORC and CSV files, with explicit malformed-record policies
* ``skyroute.functions``  column functions: powers, power lists, the Java-compatible string hash
* ``skyroute.operators``  relational operators: aggregates, mergeable means, current-state
                          reduction, partition placement, validation
* ``skyroute.plans``      the named jobs, each a function of ``(spark, input_dir)``
* ``skyroute.streaming``  Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"
