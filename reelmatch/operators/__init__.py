"""DataFrame-in, DataFrame-out operators. Each processes keys in bulk, never one at a time."""
