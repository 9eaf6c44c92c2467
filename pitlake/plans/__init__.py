"""The jobs that build and maintain the warehouse.

Each module ends with ready-made runs of its jobs. These take a session and the folder of an archive, build the
tables in a temporary warehouse, and return what was stored.
"""
