"""Entry point for ``python -m watchfloor`` and ``spark-submit watchfloor/__main__.py``."""

import sys

from watchfloor.cli import main

sys.exit(main())
