"""Entry point for `python -m musterbook.llm` and `spark-submit`."""

from musterbook.llm.cli import main

if __name__ == "__main__":
    main()
