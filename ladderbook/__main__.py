"""CLI entry point for ``python -m ladderbook`` and ``spark-submit``."""

import sys

from ladderbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
