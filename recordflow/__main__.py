"""``python -m recordflow <module>.<function> <folder>``."""

from recordflow.cli import main

main()
