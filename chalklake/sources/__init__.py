"""Readers and writers for workbooks, incoming CSV files, data lake layers and relational databases."""
