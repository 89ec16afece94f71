"""Column-level rules: each function maps Columns to a Column of built-in expressions."""
