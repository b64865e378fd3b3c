"""Entry point for ``python -m yardlight`` and ``spark-submit``."""

import sys

from yardlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
