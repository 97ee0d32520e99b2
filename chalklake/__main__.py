"""Entry point for `python -m chalklake` and for spark-submit."""

import sys

from chalklake.cli import main

sys.exit(main())
