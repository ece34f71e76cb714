"""orchard: review analytics and frequent-itemset mining as Spark DataFrame jobs.

Sub-packages:

* ``sources``   – declared schemas, table readers and report writers.
* ``functions`` – column expressions (cleaning, parsing, bucketing, rendering).
* ``operators`` – DataFrame-to-DataFrame building blocks (dedup, top-k,
  baskets, itemset mining, similarity, graphs, recommenders, quality checks).
* ``plans``     – end-to-end jobs that read the tables under a base folder and
  return a result DataFrame, optionally writing their reports.
* ``streaming`` – Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
