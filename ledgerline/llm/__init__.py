"""Corpus operators: the steps that turn raw web documents into training text."""
