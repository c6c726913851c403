"""Incremental jobs over report files arriving in a folder."""
