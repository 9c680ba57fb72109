"""Operators that prepare text corpora for training language models."""

from subflow.functions.shipping import ship_by_value

ship_by_value(__name__)
