"""File-based generation and multiplication of large dense matrices."""
