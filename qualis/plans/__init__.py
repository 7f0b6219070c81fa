"""Whole jobs over the configuration: preflight, entity runs, catalog runs, increments."""
