"""Main text extraction from web pages using a graphical model over the DOM. See :mod:`.main_text` for entry points."""
