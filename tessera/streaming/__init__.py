"""Structured Streaming building blocks: idempotent per-batch sinks, windowed
counts, end-of-input markers for bounded replays, and running counts on the
state store."""
