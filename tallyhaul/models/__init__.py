"""Models with distributed training and inference over the tables."""
