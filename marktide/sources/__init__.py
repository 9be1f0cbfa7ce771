"""Readers for landed price files, bulk history, archives and stored tables."""
