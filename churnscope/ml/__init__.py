"""Churn labels, model inputs, distributed training and evaluation."""
