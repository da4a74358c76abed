"""Ratings analytics: related songs and artists, listener segmentation and predictions."""
