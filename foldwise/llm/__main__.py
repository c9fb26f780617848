"""Entry point for ``python -m foldwise.llm`` and ``spark-submit``."""

from foldwise.llm.cli import main

if __name__ == "__main__":
    main()
