"""quire: document, workload and queue-metric jobs written as Spark DataFrame functions."""
