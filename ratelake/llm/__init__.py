"""Text-corpus operators: deduplication, classification, mixing and tokenization of documents."""
