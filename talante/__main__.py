"""CLI entry point for `python -m talante` and `spark-submit talante/__main__.py`."""

from talante.cli import main

main()
