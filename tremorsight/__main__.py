"""CLI entry point for ``python -m tremorsight`` and spark-submit."""

import sys

from tremorsight.cli import main

sys.exit(main())
