"""Entry point for ``python -m freguesia`` and spark-submit."""

from freguesia.cli import main

if __name__ == "__main__":
    main()
