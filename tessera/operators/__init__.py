"""Table operators: deduplication, merges, history, keys, mutations, declared joins and data checks."""
