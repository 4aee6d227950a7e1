"""Training-data operators: cleaning, de-duplication, mixing and tokenizing of text corpora."""
