"""Readers, writers and the keyed merge used by stored job steps."""
