"""End-to-end jobs composed from the operators: ingest, the two readers and reports."""
