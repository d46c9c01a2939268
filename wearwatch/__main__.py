"""CLI entry point for ``python -m wearwatch`` and ``spark-submit``."""

import sys

from wearwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
