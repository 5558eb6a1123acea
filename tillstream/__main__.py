"""CLI entry point. Run with ``python -m tillstream`` or pass this file to spark-submit."""

from tillstream.cli import main

if __name__ == "__main__":
    main()
