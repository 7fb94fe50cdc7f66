"""Warehouse relations, composed from the operators: staging, intermediate, marts and reports."""
