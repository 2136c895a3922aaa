"""CLI entry point for ``python -m trackside`` and ``spark-submit trackside/__main__.py``."""

from trackside.cli import main

if __name__ == "__main__":
    main()
