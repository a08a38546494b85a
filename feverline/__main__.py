"""Entry point for ``python -m feverline``, also usable as the ``spark-submit`` application file."""

from feverline.cli import main

if __name__ == "__main__":
    main()
