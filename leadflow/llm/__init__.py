"""Preparing text corpora for training language models: quality rules, near duplicates,
decontamination, source mixing, token files, and finding personal data and secrets.
"""
