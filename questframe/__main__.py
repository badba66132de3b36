"""Entry point for ``python -m questframe`` and ``spark-submit``."""

from questframe.cli import main

if __name__ == "__main__":
    main()
