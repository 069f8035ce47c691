"""Entry point for ``python -m footfall.llm``."""

from footfall.llm.cli import main

if __name__ == "__main__":
    main()
