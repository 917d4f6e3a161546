"""NumPy kernels that operate on a single bounded block of points. Spark handles grouping the points into blocks."""
