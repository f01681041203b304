"""Run with ``python -m commerce_marts``, or pass this file to ``spark-submit``."""

import sys

from commerce_marts.cli import main

if __name__ == "__main__":
    sys.exit(main())
