"""Column expressions, reshaping helpers and two executor-side NumPy kernels."""
