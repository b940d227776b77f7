"""Operators for preparing language-model training data: deduplication, decontamination,
quality, toxicity and secret filters, language-model scores, web archives and packing."""
