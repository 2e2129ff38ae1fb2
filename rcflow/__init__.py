"""rcflow: Spark-native analytics for wiki change feeds.

The package turns captured server-sent-event feeds and per-wiki topic logs
into validated, labelled change events, counts them per interval, builds the
JSON summary documents the change-feed dashboards consume, and delivers them.
Every operator is a plain ``DataFrame -> DataFrame`` function, so the same
code serves batch replay and Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
