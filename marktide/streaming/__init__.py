"""Restartable streaming jobs that keep the layer tables current as inputs arrive."""
