"""DataFrame operators: cleaners, quality checks, upserts, month partitions, summary, graph."""
