"""``python -m forumlens``: the command line in :mod:`forumlens.cli`."""

import sys

from forumlens.cli import main

sys.exit(main())
