"""Run a job: ``python -m tallymill``, or pass this file to ``spark-submit``."""

import sys

from tallymill.cli import main

sys.exit(main())
