"""Column builders: row predicates, statistics, value formatting."""
