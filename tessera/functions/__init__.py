"""Column expressions: tokenizers, delimited and JSON codecs, and the bare
Avro datum codec."""
