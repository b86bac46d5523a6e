"""CLI entry point for `python -m netcord`."""

import sys

from netcord.cli import main

sys.exit(main())
