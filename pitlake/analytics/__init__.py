"""Championship reports.

Functions that take DataFrames expect silver column names and one current row per business key, as in the merged
silver tables. Functions that take a SparkSession and ``data_dir`` run the same reports over an archive.
"""
