"""Entry point for ``python -m shelfclock`` and ``spark-submit``."""

from shelfclock.cli import main

if __name__ == "__main__":
    main()
