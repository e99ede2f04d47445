"""CLI entry point. Run ``python -m tapemill.llm`` or pass this file to ``spark-submit``."""

from tapemill.llm.cli import main

if __name__ == "__main__":
    main()
