"""Entry point for ``python -m marquee.llm``, which runs one corpus operator."""

from marquee.llm.cli import main

if __name__ == "__main__":
    main()
