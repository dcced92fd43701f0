"""Entry point for ``python -m tallypress`` and for spark-submit."""

from tallypress.cli import main

if __name__ == "__main__":
    main()
