"""Column expressions shared by the operators: row keys,
validation rules and rounding."""
