"""Column expressions: calendar arithmetic, exact rounding and business rules."""
