"""Structured Streaming versions of the stateless jobs.

Each job reads a table folder as an unbounded file stream, applies the same
column logic as its batch twin and appends to a sink that survives restarts:
a file sink (its commit log makes output exactly-once) or a ``foreachBatch``
merge numbered by micro-batch id, so a replayed batch changes nothing.
"""
