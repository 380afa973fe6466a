"""CLI entry point for ``python -m epitide`` and ``spark-submit``."""

import sys

from epitide.cli import main

sys.exit(main())
