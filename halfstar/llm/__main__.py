"""Entry point for the corpus CLI: ``python -m halfstar.llm``."""

from halfstar.llm.cli import main

if __name__ == "__main__":
    main()
