"""``python -m clicktide``: see ``clicktide.cli``."""

import sys

from clicktide.cli import main

sys.exit(main())
