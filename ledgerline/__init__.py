"""ledgerline: Spark jobs that clean retail-bank feeds and load a star schema and a property graph.

The library is a set of ``DataFrame -> DataFrame`` functions with I/O kept at the edges:

* ``ledgerline.functions``  column standardisers (ids, codes, names, phones, money, times)
* ``ledgerline.sources``    scans of feed and warehouse tables, load manifests and sinks
* ``ledgerline.operators``  cleaners, data-quality checks, upserts, the daily summary, the graph
* ``ledgerline.plans``      runnable jobs of ``(spark, tables_dir)`` and the analytical reports
* ``ledgerline.streaming``  file-stream ingestion and streaming upserts
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
