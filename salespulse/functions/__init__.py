"""Column expressions and driver-side parameter arithmetic shared by the operators."""
