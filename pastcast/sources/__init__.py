"""Readers and writers for the project's inputs and outputs."""
