"""CLI entry point for ``python -m forecourt`` and ``spark-submit``."""

from forecourt.cli import main

if __name__ == "__main__":
    main()
