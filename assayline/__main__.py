"""The entry point for ``python -m assayline`` and for ``spark-submit``."""

from assayline.cli import main

if __name__ == "__main__":
    main()
