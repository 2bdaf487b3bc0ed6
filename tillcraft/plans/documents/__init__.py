"""Derive order system documents from the fact tables, number them and trace their lineage."""
