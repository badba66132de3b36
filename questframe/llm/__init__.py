"""Prepare text corpora for language-model training: filtering, deduplication, scoring, archiving and packing."""
