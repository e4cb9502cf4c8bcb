"""Checks and loaders for the files in the landing folders."""
