"""Entry point for `python -m clicktrail` and spark-submit."""

import sys

from clicktrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
