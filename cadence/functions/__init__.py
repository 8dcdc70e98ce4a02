"""Column expressions and fixed value lists used by the reports."""
