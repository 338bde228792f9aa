"""Column expressions: SQL helpers, label rules and vectorised signal features."""
