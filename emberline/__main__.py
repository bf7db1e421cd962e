"""CLI entry point: ``python -m emberline --help``."""

from emberline.cli import main

main()
