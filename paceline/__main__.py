"""CLI entry point: ``python -m paceline --help``."""

import sys

from paceline.cli import main

if __name__ == "__main__":
    sys.exit(main())
