"""mapwright: rule-driven table mapping and data cleaning on Apache Spark.

The package routes landed files to named rule sets, derives columns from
declarative rules, scrubs and validates text and dates, profiles tables,
looks up effective-dated rates and reads and writes CSV.  Everything is
expressed with DataFrame operations so Catalyst can prune, push down and
plan the work for a cluster.

Layout:

* ``functions``  column-level building blocks (``Column -> Column``)
* ``operators``  table-level building blocks (``DataFrame -> DataFrame``)
* ``sources``    readers, writers and the small persistent-table helpers
* ``plans``      the end-to-end jobs, each taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
