"""CLI entry point for ``python -m yardbook`` and ``spark-submit``."""

from yardbook.cli import main

if __name__ == "__main__":
    main()
