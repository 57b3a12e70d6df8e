"""Structured Streaming versions of the jobs.

Every stream reads landed files with a fixed schema, keeps its progress in a
checkpoint folder and writes through a sink that is safe to replay: a
micro-batch that runs again after a failure rewrites its own output instead
of adding to it.  Each job function starts the query, runs it until the
available input is consumed (or returns the running query when asked), and
reads back what it stored.
"""
