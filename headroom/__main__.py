"""CLI entry point for ``python -m headroom`` and ``spark-submit headroom/__main__.py``."""

from headroom.cli import main

if __name__ == "__main__":
    main()
