"""Text file processing: line numbering, inverted indexing and nonce search."""
