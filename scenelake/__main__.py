"""CLI entry point for ``python -m scenelake`` and ``spark-submit``."""

from scenelake.cli import main

if __name__ == "__main__":
    main()
