"""Entry point for ``python -m flowlens`` and ``spark-submit``."""

import sys

from flowlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
