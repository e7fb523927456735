"""Column expressions for timestamps, JSON fields, number formatting and mergeable aggregates."""
