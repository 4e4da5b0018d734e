"""DataFrame transformations: joins, ordering, splits, profiling and metrics."""
