"""A Katz back-off language model for full-corpus training and document-level scoring.

`model` defines the training and scoring jobs, and `shards` implements their per-task logic. `words`
encodes text as word ids, `grams` compares n-grams, `blocks` serializes them for shuffles and
storage, and `discounts` implements Good-Turing discounting.
"""
