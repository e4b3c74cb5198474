"""Entry point for ``python -m tallyloom`` and ``spark-submit``."""

import sys

from tallyloom.cli import main

sys.exit(main())
