"""Preparing text corpora for language-model training: filtering,
deduplication, source mixing, fingerprints, language-model scores, packing
and token files. Every operator takes and returns DataFrames."""
