"""Structured Streaming jobs. Each stores its tables and checkpoint under one output directory and
can be stopped and restarted at any point without losing or duplicating rows.
"""
