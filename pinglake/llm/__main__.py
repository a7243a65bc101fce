"""Entry point for ``python -m pinglake.llm`` and for ``spark-submit``."""

from pinglake.llm.cli import main

if __name__ == "__main__":
    main()
