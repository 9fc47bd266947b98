"""Structured Streaming jobs over the transaction and alert topics.

Each job is a function from a streaming DataFrame to the rows it emits (usable
on tables too), plus a ``start_*`` helper that wires it to a sink with its own
checkpoint. File sinks are exactly-once; a restart from the checkpoint neither
repeats nor loses rows.
"""
