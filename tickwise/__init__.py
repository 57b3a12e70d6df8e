"""tickwise: trade-stream analytics on Spark.

Raw exchange trade frames become rupee trades priced at the FX rate in force
at each event time; trades above a value threshold raise alerts; trades are
summarised per micro-batch and per event-time window; the stored summaries and
alerts feed a dashboard snapshot.  Every step is a DataFrame transformation
that runs the same way on a table and, where it makes sense, on a stream.

Layout:

- ``tickwise.functions``: column expressions (JSON tokens, money text, time labels).
- ``tickwise.sources``: table readers, run folders and replay-safe writers.
- ``tickwise.operators``: DataFrame -> DataFrame operators, grouped by domain.
- ``tickwise.plans``: whole jobs that read the tables, run operators and write results.
- ``tickwise.streaming``: Structured Streaming versions of the jobs.
"""

__all__ = ["config"]
