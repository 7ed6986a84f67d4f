"""Readers and writers for the tables the reports consume."""
