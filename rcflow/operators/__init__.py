"""DataFrame operators: validation, batching, counters, documents, ordering, sketches."""
