"""Command-line entry point. See `python -m hearthcast --help`."""

import sys

from hearthcast.cli import main

sys.exit(main())
