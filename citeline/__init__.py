"""citeline: citation-graph, patent-table and text-corpus analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst can prune columns, push filters into the Parquet
scan and plan partial aggregation.  Modules:

* ``citeline.functions`` -- reusable column expressions (parsing, cleaning,
  tokenising).
* ``citeline.sources``   -- readers and writers: delimited text, key/value
  text, SequenceFiles, catalog tables and whole binary files.
* ``citeline.operators`` -- the analytics: citation lists and counts, joins,
  country/year summaries, word counts, sorting, graph algorithms and the
  hooks for caller-supplied code.
* ``citeline.plans``     -- end-to-end jobs over a folder of tables.
* ``citeline.streaming`` -- incremental versions of the counting jobs on
  Structured Streaming.
"""

__version__ = "0.1.0"
