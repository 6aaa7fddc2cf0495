"""Supervised jobs trained on labelled pairs, and unsupervised jobs that need no labels."""
