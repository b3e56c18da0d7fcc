"""Training and inference for the language, text, clustering and scoring models."""
