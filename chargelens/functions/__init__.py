"""Column expressions: each takes and returns ``Column`` objects and starts no job."""
