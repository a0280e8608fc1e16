"""Text-corpus preparation for language-model training: filtering, near-duplicate
search, decontamination, privacy, token files, packing and sharding."""
