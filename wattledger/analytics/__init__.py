"""Market analytics computed from the stored batches."""
