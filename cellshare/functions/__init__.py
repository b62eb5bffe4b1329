"""Column-level helpers: time arithmetic, clock buckets and pro-rata allocation."""
