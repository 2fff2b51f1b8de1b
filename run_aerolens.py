"""spark-submit launcher for the aerolens command-line runner."""

from aerolens.cli import main

if __name__ == "__main__":
    main()
