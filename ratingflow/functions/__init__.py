"""Column expressions and executor-side conversions for Arrow batches."""
