"""DataFrame-in, DataFrame-out operators grouped by workflow stage."""
