"""Whole jobs: queries over a data folder and jobs over a warehouse."""
