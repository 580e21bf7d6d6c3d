"""Entry point for ``python -m bellfield`` and spark-submit."""

import sys

from bellfield.cli import main

if __name__ == "__main__":
    sys.exit(main())
