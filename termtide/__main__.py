"""Entry point for ``python -m termtide`` and ``spark-submit``."""

from termtide.cli import main

if __name__ == "__main__":
    main()
