"""Readers and writers for tables, JSON Lines dumps, image directories, CSV outputs and HTTP."""
