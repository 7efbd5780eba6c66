"""CLI entry point for ``python -m wearline`` and ``spark-submit``."""

import sys

from wearline.cli import main

if __name__ == "__main__":
    sys.exit(main())
