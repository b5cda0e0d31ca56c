"""Entry point for `python -m tallyfleet` and `spark-submit tallyfleet/__main__.py`."""

import sys

from tallyfleet.cli import main

if __name__ == "__main__":
    sys.exit(main())
