"""Utilities shared by the corpus operators."""
