"""Entry point for ``python -m civiclake`` and for ``spark-submit``."""

import sys

from civiclake.cli import main

if __name__ == "__main__":
    sys.exit(main())
