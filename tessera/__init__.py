"""tessera: DataFrame-first jobs for text, message streams, Avro records,
keyed tables, wide-column cells and constrained relational loads on Spark.

Every job composes Spark DataFrame or Structured Streaming operators; Python
code only runs where a caller supplies their own function or where no
built-in expression exists (decoding bare Avro datums).
"""

__all__ = ["session", "sources", "functions", "operators", "streaming", "plans"]
