"""CLI entry point for `python -m tillstream` and `spark-submit`."""

import sys

from tillstream.cli import main

if __name__ == "__main__":
    sys.exit(main())
