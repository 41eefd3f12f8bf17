"""Operators that prepare text for training language models: scoring, language and
toxicity labels, duplicate removal, decontamination, tokenizing, sharding, search and
page extraction. Each module holds one operator and the jobs that run it on a folder of tables."""
