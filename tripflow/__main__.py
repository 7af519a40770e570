"""Run the CLI with ``python -m tripflow`` or ``spark-submit``."""

from tripflow.cli import main

if __name__ == "__main__":
    main()
