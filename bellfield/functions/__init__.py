"""Column expressions, and the NumPy kernels that evaluate a network on one Arrow batch."""
