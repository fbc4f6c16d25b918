"""Claims cleaning, development triangles and loss reserving on Apache Spark."""

from lossdev.book import Book
from lossdev.session import build_session
from lossdev.settings import Settings
from lossdev.sources.store import Store

__all__ = ["Book", "Settings", "Store", "build_session"]
