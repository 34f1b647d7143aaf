"""Operators that turn raw documents and web archives into language-model training data."""
