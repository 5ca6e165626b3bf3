"""Entry point for ``python -m tillstar`` and ``spark-submit``."""

from tillstar.cli import main

if __name__ == "__main__":
    main()
