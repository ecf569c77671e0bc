"""Column expressions and small pure helpers: dialects, row rendering, naming and paths."""
