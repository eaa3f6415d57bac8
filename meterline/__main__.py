"""Entry point for ``python -m meterline``."""

from meterline.cli import main

main()
