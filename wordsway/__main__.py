"""CLI entry point for ``python -m wordsway`` and ``spark-submit``."""

from wordsway.cli import main

if __name__ == "__main__":
    main()
