"""Operators for preparing training text: sizing, sharding, mixing, formatting, fingerprints, filters."""
