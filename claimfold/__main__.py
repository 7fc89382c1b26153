"""CLI entry point for ``python -m claimfold`` and ``spark-submit``."""

from claimfold.cli import main

if __name__ == "__main__":
    main()
