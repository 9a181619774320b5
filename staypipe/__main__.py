"""CLI entry point for ``python -m staypipe`` and ``spark-submit``."""

from staypipe.cli import main

if __name__ == "__main__":
    main()
