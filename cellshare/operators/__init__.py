"""DataFrame operators: keyed timelines, as-of matching, visits and clock slicing."""
