"""Entry point for ``python -m listing_lake`` and for spark-submit."""

from listing_lake.cli import main

if __name__ == "__main__":
    main()
