"""Entry point for ``python -m placetally`` and ``spark-submit``."""

from placetally.cli import main

if __name__ == "__main__":
    main()
