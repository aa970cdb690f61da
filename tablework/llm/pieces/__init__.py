"""Sample and decode SentencePiece segmentations. See :mod:`.encoding` for the API."""
