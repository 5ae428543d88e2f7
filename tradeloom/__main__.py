"""Entry point for ``python -m tradeloom`` and ``spark-submit``."""

from tradeloom.cli import main

if __name__ == "__main__":
    main()
