"""CLI entry point. Run ``python -m standpipe --help``, or pass this file to ``spark-submit``."""

from standpipe.cli import main

if __name__ == "__main__":
    main()
