"""CLI entry point for ``python -m demandgrid`` and ``spark-submit``."""

from demandgrid.cli import main

if __name__ == "__main__":
    main()
