"""CLI entry point: `python -m corater --help`."""

from corater.cli import main

main()
