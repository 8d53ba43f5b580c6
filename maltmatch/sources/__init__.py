"""Readers for input files, and writers for output tables and exports."""
