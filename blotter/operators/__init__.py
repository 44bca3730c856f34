"""Cleaning steps, report shapes and reports as DataFrame functions."""
