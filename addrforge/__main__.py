"""Entry point for ``python -m addrforge`` and for ``spark-submit``."""

import sys

from addrforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
