"""CLI entry point for ``python -m halfstar`` and ``spark-submit halfstar/__main__.py``."""

from halfstar.cli import main

if __name__ == "__main__":
    main()
