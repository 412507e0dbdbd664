"""Readers for input tables and incoming files, and storage for job outputs."""
