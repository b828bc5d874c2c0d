"""CLI entry point for ``python -m lotledger`` and ``spark-submit``."""

from lotledger.cli import main

main()
