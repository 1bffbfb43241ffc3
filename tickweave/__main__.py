"""Command-line entry point: `python -m tickweave --help`."""

from tickweave.cli import main

main()
