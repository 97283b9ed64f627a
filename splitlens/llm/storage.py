"""Intermediate tables in storage that all executors share, as the rest of the library writes them."""

from splitlens.sources.storage import checkpoint, shared_folder

__all__ = ["checkpoint", "shared_folder"]
