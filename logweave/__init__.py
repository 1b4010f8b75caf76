"""logweave: log and clickstream analytics on Spark DataFrames.

The package turns raw web-server logs, delimited exports, key-value command logs
and message-topic records into tables, and runs the usual reports over them:
word and URL counts, top items per group, dwell time at base stations, request
counts per province by IP range, cart and leaderboard state, and resumable
streaming ingestion.

Layout:

* ``functions`` - column expressions (tokenising, URL hosts, IPv4 numbers,
  access-log parsing, strict number parsing, partition routing).
* ``sources`` - readers and writers (text files, delimited lines, JSON, JDBC,
  per-key text folders, topic records).
* ``operators`` - reusable DataFrame operators (ranking, range join, keyed
  state folds, sampling, approximate statistics).
* ``plans`` - the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming sources, sinks and stateful jobs.
"""

__version__ = "0.1.0"
