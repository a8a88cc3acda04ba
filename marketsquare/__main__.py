"""CLI entry point for ``python -m marketsquare`` and ``spark-submit``."""

import sys

from marketsquare.cli import main

if __name__ == "__main__":
    sys.exit(main())
