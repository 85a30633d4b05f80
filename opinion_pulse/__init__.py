"""Public-opinion tracking on Spark.

Posts from a social feed and headlines from newspaper archive pages are
selected, cleaned, sentiment-scored, aggregated in event-time windows and
combined into daily keyword and sentiment series; stored data is profiled
for quality. Everything is expressed with DataFrame and Structured Streaming
operators so the same code runs on a laptop and on a large cluster.

Subpackages:

- ``functions``: Column expressions (text cleaning, epoch parsing, labels,
  score lists, day labels, archive addresses, HTML extraction UDFs).
- ``sources``: readers with declared schemas and the table sinks.
- ``operators``: DataFrame-to-DataFrame transforms.
- ``streaming``: checkpointed Structured Streaming jobs.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
