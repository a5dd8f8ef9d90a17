"""CLI entry point; also the application script for ``spark-submit``."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
