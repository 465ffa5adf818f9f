"""Landed tables as stream sources."""

from linecast.sources.tables import table_path


def stream_source(root: str, name: str) -> str:
    """A file-stream source path for one landed table (a folder or a single file)."""
    return table_path(root, name) + "*"
