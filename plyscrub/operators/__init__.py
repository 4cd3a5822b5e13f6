"""DataFrame-to-DataFrame operators: shaping, checks, replay, reports and shards."""
