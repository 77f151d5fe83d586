"""CLI entry point for ``python -m lexivote`` and ``spark-submit``."""

import sys

from lexivote.cli import main

if __name__ == "__main__":
    sys.exit(main())
