"""CLI entry point for ``python -m airtrace`` and ``spark-submit airtrace/__main__.py``."""

from airtrace.cli import main

if __name__ == "__main__":
    main()
