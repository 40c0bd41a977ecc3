"""CLI entry point for ``python -m firmrisk`` and ``spark-submit``."""

from firmrisk.cli import main

if __name__ == "__main__":
    main()
