"""Command-line entry points, run as ``python -m tessera.jobs.<name> ...``."""
