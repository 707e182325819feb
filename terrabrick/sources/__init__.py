"""Readers and writers for workspace tables and exchange formats."""
