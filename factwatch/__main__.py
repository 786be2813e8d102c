"""CLI entry point for `python -m factwatch` and `spark-submit factwatch/__main__.py`."""

import sys

from factwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
