"""Column-to-column functions built from Spark's native expressions."""

