"""Data quality reports and quality-gated loads for the racing data.

Functions that take a session and ``data_dir`` run over an archive; the others take DataFrames.
"""
