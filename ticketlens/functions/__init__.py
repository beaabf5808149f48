"""Column expressions and small DataFrame helpers shared by every job."""
