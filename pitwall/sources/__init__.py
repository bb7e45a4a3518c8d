"""Readers and writers for the racing tables."""
