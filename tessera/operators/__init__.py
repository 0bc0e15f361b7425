"""DataFrame-to-DataFrame operators of the five workloads."""
