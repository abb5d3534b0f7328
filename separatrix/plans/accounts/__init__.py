"""Multiclass classification jobs on high-dimensional feature vectors."""
