"""Operators that prepare text corpora for language-model training: language identification,
deduplication of lines, passages, documents and embeddings, fingerprints, licence scans, web archives,
source mixing and tokenisation. Nothing outside this subpackage imports it."""
