"""Run the command-line jobs: ``python -m conflictlake <command> ...``."""

from conflictlake.cli import main

main()
