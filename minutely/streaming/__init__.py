"""Structured Streaming jobs: stage ingest, staging load, fact load, running aggregates,
the product merge stream and consumer positions on the staging feed."""
