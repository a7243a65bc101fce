"""Entry point for ``python -m pinglake`` and for ``spark-submit``."""

from pinglake.cli import main

if __name__ == "__main__":
    main()
