"""CLI entry point for ``python -m milepost``."""

from milepost.cli import main

main()
