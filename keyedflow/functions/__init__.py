"""Column expressions shared by the operators: line and word splitting,
strict integer parsing, reading parsing and rendering, seeded draws."""
