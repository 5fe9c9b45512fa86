"""Column expressions: IPv4 and CIDR parsing, log-line checks, UTC calendar buckets."""
