"""Operators that prepare text for language-model training: language
identification, near-duplicate search, benchmark decontamination, personal-data
search, tokenization and sharding."""
