"""Column-level helpers: cell cleaning, page keys, scoring and repeatable draws."""

from rosterforge.functions import cells, draws, keys, scoring

__all__ = ["cells", "draws", "keys", "scoring"]
