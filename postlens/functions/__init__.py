"""Column expressions for text, time, vectors and display."""
