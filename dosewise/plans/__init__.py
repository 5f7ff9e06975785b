"""Analyses over the campaign tables, grouped by subject. Every function takes a
:class:`dosewise.catalog.Tables` bundle and returns a lazy DataFrame."""
