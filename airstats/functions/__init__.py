"""Column expressions shared by operators: time, geography, JSON, text."""
