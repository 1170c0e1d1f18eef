"""eddyline: keyed event analytics on Spark tables and Structured Streaming.

The library turns raw text lines, JSON message envelopes and binary frames into
typed DataFrames, aggregates them per key over tumbling, sliding, session, count
and change-triggered windows, joins keyed feeds by window, keeps running per-key
totals that survive restarts, and audits late data against watermark policies.

Layout:

* ``sources``   -- reading tables, landing folders and message-bus records.
* ``functions`` -- column expressions: strict number parsing, tokenizers, codecs.
* ``operators`` -- DataFrame -> DataFrame building blocks (windows, ordered scans,
  triggers, lateness audits, joins, cell upserts, sketches).
* ``plans``     -- the named jobs, each a function of ``(spark, folder)``.
* ``streaming`` -- the Structured Streaming forms of the jobs.
* ``sinks``     -- text, table and bus-record writers.
"""

__version__ = "0.1.0"
