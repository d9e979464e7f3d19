"""CLI entry point for ``python -m screenline`` and ``spark-submit``."""

from screenline.cli import main

if __name__ == "__main__":
    main()
