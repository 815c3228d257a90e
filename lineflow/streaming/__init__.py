"""Stateful and multi-output streaming building blocks."""
