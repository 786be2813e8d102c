"""Tests for the corpus operators. Set TOKENIZER_DIR to the directory of vocabulary files."""
