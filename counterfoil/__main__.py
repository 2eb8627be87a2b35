"""Entry point for ``python -m counterfoil`` and ``spark-submit``."""

import sys

from counterfoil.cli import main

if __name__ == "__main__":
    sys.exit(main())
