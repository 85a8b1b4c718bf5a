"""Entry point for ``python -m tidyvault`` and ``spark-submit``."""

import sys

from tidyvault.cli import main

if __name__ == "__main__":
    sys.exit(main())
