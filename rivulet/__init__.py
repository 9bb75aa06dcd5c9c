"""rivulet: streaming ETL and changelog processing on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators that accept batch
or streaming input, plus readers and writers around them:

* ``rivulet.sources``   -- tables, topics, CSV lines, JDBC, CDC feeds, replay.
* ``rivulet.sinks``     -- keyed upsert files, JDBC append/upsert, rolling text,
  console and result tables.
* ``rivulet.functions`` -- column expressions: JSON codecs, tokenising, text.
* ``rivulet.operators`` -- changelog algebra, lookups, windows, top-k, sketches,
  constraints and column edits.
* ``rivulet.streaming`` -- Structured Streaming runners and stateful operators.
* ``rivulet.plans``     -- complete jobs, each a function ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
