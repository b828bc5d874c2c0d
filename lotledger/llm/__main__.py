"""``python -m lotledger.llm``: apply one corpus operator to a folder."""

from lotledger.cli import main
from lotledger.llm import queries

if __name__ == "__main__":
    main(packages=[queries])
