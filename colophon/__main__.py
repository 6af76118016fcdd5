"""CLI entry point for ``python -m colophon`` and ``spark-submit``."""

from colophon.cli import main

if __name__ == "__main__":
    main()
