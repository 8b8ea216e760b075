"""Column expressions and DataFrame helpers shared by the feature jobs."""
