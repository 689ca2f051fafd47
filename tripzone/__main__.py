"""``python -m tripzone``: the command line of ``tripzone.cli``."""

from tripzone.cli import main

main()
