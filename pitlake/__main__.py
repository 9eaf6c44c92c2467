"""CLI entry point for ``python -m pitlake`` and ``spark-submit``."""

import sys

from pitlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
