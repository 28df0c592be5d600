"""CLI entry point for ``python -m homeledger`` and ``spark-submit``."""

from homeledger.cli import main

if __name__ == "__main__":
    main()
