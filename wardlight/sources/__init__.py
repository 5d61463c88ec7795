"""Readers for raw input data and storage for job outputs."""
