"""Column expressions shared by the operators: paths, JSON fields, numbers and time."""
