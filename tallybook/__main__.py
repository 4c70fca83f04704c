"""CLI entry point for ``python -m tallybook`` and spark-submit."""

import sys

from tallybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
