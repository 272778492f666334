"""feedline: feed analytics and pipeline lineage on Spark.

RSS items are loaded into raw tables, staged and deduplicated into article
models and checked by column tests.  Sync connections, orchestrator tasks,
model manifests, warehouse listings and scheduler events become catalog
entities and one lineage graph in which every dataset appears once.  Every
step is a DataFrame, Spark SQL or Structured Streaming transformation.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
