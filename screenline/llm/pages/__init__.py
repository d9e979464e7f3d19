"""Main text extraction for web pages."""

from screenline.llm.pages.extraction import MainTextExtractor

__all__ = ["MainTextExtractor"]
