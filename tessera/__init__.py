"""tessera: retail analytics jobs on Apache Spark.

Raw landed files become clean, analysis-ready tables: batch and incremental
ingestion, quality rules and quarantine, change data capture into type 1 and
type 2 dimensions, as-of reads and restores over a change log, retail marts,
churn features and models, and text normalisation and retrieval.  Every job
is a function over Spark DataFrames, so the work runs on the cluster.
"""

__all__ = ["session"]
