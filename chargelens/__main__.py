"""CLI entry point for ``python -m chargelens`` and ``spark-submit``."""

import sys

from chargelens.cli import main

sys.exit(main())
