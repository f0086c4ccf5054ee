"""Prepare text corpora for language-model training: filter, deduplicate, score, tokenise, pack and shard."""
