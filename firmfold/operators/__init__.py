"""Record linkage steps. Each takes DataFrames and returns a DataFrame or a model."""
