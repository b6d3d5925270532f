"""Data quality: checks that return failing rows, data profiling, and repair of readings."""
