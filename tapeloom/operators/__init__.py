"""DataFrame transformations. Each processes all symbols in a single query plan."""
