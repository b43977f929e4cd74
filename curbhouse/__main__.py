"""CLI entry point for ``python -m curbhouse`` and ``spark-submit``."""

import sys

from curbhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
