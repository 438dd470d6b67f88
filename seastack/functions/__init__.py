"""Column expressions shared by the operators: pure functions of columns."""
