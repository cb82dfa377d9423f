"""CLI entry point, run with `python -m gateclock` or as the `spark-submit` application file."""

import sys

from gateclock.cli import main

sys.exit(main())
