"""Entry point for ``python -m termloom``."""

from termloom.cli import main

main()
