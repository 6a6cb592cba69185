"""tideline: a Spark-native warehouse for Spark event logs.

Listener logs are read as a table of lines, typed into events, and folded
into fact tables (applications, jobs, stages, executors, SQL executions,
configuration) with DataFrame operations.  Reports, data checks and the
incremental daily ingest are built on those tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
