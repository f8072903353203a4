"""Restartable streams that apply request logs as they arrive."""
