"""``python -m assayer``: see ``assayer.cli``."""

import sys

from assayer.cli import main

sys.exit(main())
