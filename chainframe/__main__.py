"""Entry point for ``python -m chainframe`` and ``spark-submit``."""

from chainframe.cli import main

if __name__ == "__main__":
    main()
