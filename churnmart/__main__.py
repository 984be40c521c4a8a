"""Entry point for `python -m churnmart` and for spark-submit."""

from churnmart.cli import main

if __name__ == "__main__":
    main()
