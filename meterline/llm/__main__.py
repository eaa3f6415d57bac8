"""Entry point for ``python -m meterline.llm``."""

from meterline.llm.cli import main

main()
