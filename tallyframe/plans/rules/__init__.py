"""The transaction rules engine: parsing, classification and summaries."""
