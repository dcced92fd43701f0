"""Column expressions for business rules and for parsing timestamps, URLs, JSON and tokens."""
