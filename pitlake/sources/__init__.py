"""Data sources: landing files, an archive of historical batches, and inline literal tables."""
