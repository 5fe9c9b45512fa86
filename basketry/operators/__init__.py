"""DataFrame operators: aggregates, top-N, the IPv4 range join, heavy hitters."""
