"""Batch jobs that move claims between the stages of the intake pipeline."""
