"""Column expressions, and the small Arrow and numpy helpers that run inside tasks."""
