"""Entry point for ``python -m termloom.llm JOB ...``."""

from termloom.llm.cli import main

if __name__ == "__main__":
    main()
