"""CLI entry point for ``python -m holdshort`` and ``spark-submit``."""

from holdshort.cli import main

main()
