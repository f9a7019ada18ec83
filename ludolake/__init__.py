"""A layered lakehouse and analytics library for game store data, built on PySpark."""

from ludolake.session import build_session
from ludolake.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "build_session"]
