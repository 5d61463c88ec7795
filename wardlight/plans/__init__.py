"""Batch jobs. Each job reads its inputs from storage, runs the operators and writes its outputs."""
