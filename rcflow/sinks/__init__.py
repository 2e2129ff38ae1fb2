"""Sinks: the file log, tables kept up to date by upsert, and HTTP delivery."""

from rcflow.sinks.http import HttpTransport, RecordingTransport, post_documents, read_recorded_requests
from rcflow.sinks.log import append_new_records, assign_log_positions, write_records

__all__ = [
    "HttpTransport",
    "RecordingTransport",
    "append_new_records",
    "assign_log_positions",
    "post_documents",
    "read_recorded_requests",
    "write_records",
]
