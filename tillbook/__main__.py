"""CLI entry point for ``python -m tillbook`` and ``spark-submit``."""

import sys

from tillbook.cli import main

sys.exit(main())
