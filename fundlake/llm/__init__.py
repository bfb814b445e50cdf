"""Jobs that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents; ``jobs`` applies
them to stored tables. Nothing else in the package imports this folder."""
