"""CLI entry point for ``python -m motefield`` and ``spark-submit``."""

import sys

from motefield.cli import main

sys.exit(main())
