"""Corpus CLI entry point for ``python -m motefield.llm`` and ``spark-submit``."""

import sys

from motefield.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
