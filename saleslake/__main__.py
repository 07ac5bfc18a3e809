"""CLI entry point for `python -m saleslake` and `spark-submit`."""

import sys

from saleslake.cli import main

sys.exit(main())
