"""Readers and writers for firm files, the municipality register, map shapes and stored tables."""
