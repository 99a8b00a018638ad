"""Sources and sinks: message topics (Parquet envelopes or Kafka), text,
delimited and Avro files, and range-partitioned JDBC reads."""
