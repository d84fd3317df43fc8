"""Maintenance jobs that modify a store outside an import: reset, append, delete and index.

The jobs modify the store at `store_path`. If it is omitted, they do a dry run: they load the required tables
from the landing folder into a scratch store and modify that instead.
"""
