"""Column expressions shared by the operators (paths, sizes, dates, JSON)."""
