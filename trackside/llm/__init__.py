"""Prepare LLM training data from web pages and documents. The rest of the library does not depend on this package."""
