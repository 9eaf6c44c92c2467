"""Models fitted to current race results.

Functions that take a session and ``data_dir`` read their input from an archive; the others take DataFrames.
"""
