"""Analyses implemented as DataFrame transformations. Every key includes `feed_id`."""
