"""Jobs that prepare text corpora for language-model training: clean, de-duplicate, mark, pack and search."""
