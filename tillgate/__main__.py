"""Command-line entry point for ``python -m tillgate`` and ``spark-submit``."""

import sys

from tillgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
