"""Composed jobs: the mining pipeline and one entry point per report."""
