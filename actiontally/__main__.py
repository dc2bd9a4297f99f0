"""Entry point for ``python -m actiontally`` and ``spark-submit``."""

from actiontally.cli import main

if __name__ == "__main__":
    main()
