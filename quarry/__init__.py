"""quarry: analytics jobs and reusable DataFrame operators on Spark.

Subpackages: ``sources`` (tables, files, database-style imports), ``operators``
(relational, aggregates, ordering, cleaning, graphs, features), ``functions``
(column helpers and user-function wrappers), ``models`` (trainers, tuning,
metrics), ``streaming`` (file-stream ingest) and ``plans`` (the jobs, one
module per domain, each a function of a session and a tables folder).
"""

__version__ = "0.1.0"
