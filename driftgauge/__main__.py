"""Entry point for `python -m driftgauge` and `spark-submit`."""

import sys

from driftgauge.cli import main

sys.exit(main())
