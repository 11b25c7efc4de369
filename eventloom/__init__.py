"""eventloom: event-stream and text processing as Spark DataFrame jobs.

The package is organised as

* ``functions``  -- column expressions (tokenizer, JSON codecs, renderers),
* ``operators``  -- DataFrame -> DataFrame operators (ordered scans, count
  windows, changelogs, sessions, watermarks),
* ``sources``    -- table, topic-folder and CSV readers and writers,
* ``streaming``  -- the micro-batch runner that keeps operator state between
  batches,
* ``plans``      -- the end-to-end jobs, one function per job taking
  ``(spark, data_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
