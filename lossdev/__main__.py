"""CLI entry point for ``python -m lossdev`` and ``spark-submit``."""

import sys

from lossdev.cli import main

sys.exit(main())
