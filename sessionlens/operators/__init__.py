"""Relational building blocks over typed event tables.

Every function takes a typed event DataFrame (valid rows only, as returned by
``sessionlens.sources.load_events``) and returns a DataFrame; nothing is
collected to the driver.
"""
