"""DataFrame-in, DataFrame-out operators. None processes an unbounded group in a single task."""
