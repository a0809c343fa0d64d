"""flockgraph: analytics over directed "who follows whom" graphs on Apache Spark.

The library is a set of plain functions from DataFrames to DataFrames.  Every
operator is declared with Spark's own DataFrame expressions so that Catalyst
plans it and Tungsten runs it; nothing is collected to the driver except
scalars and the handful of k-means centres.

Packages:

* ``flockgraph.sources``   -- reading the edge, account and centre tables, raw
  edge text, text round trips and idempotent ingestion.
* ``flockgraph.functions`` -- reusable column expressions (id parsing, UTC
  calendar buckets, rounding rules).
* ``flockgraph.operators`` -- graph operators: degrees, triangles, PageRank,
  shortest paths, k-means, data-quality and history reports, sketches.
* ``flockgraph.plans``     -- end-to-end jobs over a folder of tables, each a
  function of ``(spark, tables_dir)``.
* ``flockgraph.streaming`` -- Structured Streaming versions of the counters.
"""

__version__ = "0.1.0"
