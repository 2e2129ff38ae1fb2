"""Sources: the per-wiki topic log (file log or Kafka) and landed feed captures."""
from rcflow.sources.log import (
    LOG_KEY,
    distinct_records,
    read_log,
    read_topic_tail,
    read_topics,
    select_topics,
    topic_tail,
)

__all__ = [
    "LOG_KEY",
    "distinct_records",
    "read_log",
    "read_topic_tail",
    "read_topics",
    "select_topics",
    "topic_tail",
]
