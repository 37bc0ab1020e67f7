"""Operators for preparing text corpora: filtering, de-duplication, scanning, formatting and scoring."""
