"""Readers for landed tables and landed payloads."""

from regiostat.sources.landed import landed_path, read_landed

__all__ = ["landed_path", "read_landed"]
