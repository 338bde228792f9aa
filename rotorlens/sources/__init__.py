"""Readers and writers: tables, landing folders, raw file formats, requests and uploads."""
