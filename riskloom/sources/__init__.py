"""Readers for the landed CSV lines, the feed fetch log and CSV folders."""
