"""Preparing training text at scale: filtering, near-duplicates, mixing, formatting, encoding and sharding."""
