"""feedworks: device-telemetry, call-log, text and table-sync jobs on Spark.

Every job is a plain function from DataFrames (or a tables folder) to a
DataFrame, so the same logic serves batch reads, stream replays and live
topics.  Subpackages:

* ``functions``  -- column expressions (tokenizing, delimited records, JSON).
* ``operators``  -- relational building blocks (joins, top-k, sketches, graph).
* ``sources``    -- readers for text, JSON, topics, catalogs, JDBC and cells.
* ``sinks``      -- writers for text, archives, cells and keyed tables.
* ``plans``      -- the batch jobs, one function per job.
* ``streaming``  -- the Structured Streaming jobs.
"""

__version__ = "0.1.0"
