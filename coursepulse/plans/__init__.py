"""The jobs of the library, each a function from DataFrames to a DataFrame."""
