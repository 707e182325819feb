"""Column expressions: band maths, areas, names and dates."""
