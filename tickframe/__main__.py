"""Entry point for ``python -m tickframe`` and ``spark-submit``."""

from tickframe.cli import main

if __name__ == "__main__":
    main()
