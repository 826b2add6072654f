"""Load, deduplicate, audit and report on ad-impression logs with Spark."""
